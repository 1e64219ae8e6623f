-- Window rows not flagged deleted.
SELECT broadcast_id, changetypeex FROM epg_export_data
WHERE changetypeex IS DISTINCT FROM 'D'
  AND (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END)
      >= :as_of - 1
  AND (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END)
      < :as_of + :days
