-- Channels with window rows not yet sent to partners.
SELECT DISTINCT channel_id FROM epg_export_data
WHERE generate_json_status = '0'
  AND (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END)
      >= :as_of - 1
  AND (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END)
      < :as_of + :days
