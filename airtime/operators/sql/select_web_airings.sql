-- Publishable airings on web channels from yesterday for the requested days.
SELECT e.channel_id, e.broadcast_id, e.unix_start_time FROM epg_export_data e
WHERE e.changetypeex = 'C'
  AND e.channel_id IN (SELECT channelid FROM channel_service WHERE webenabled = 'Y' AND source IS NOT NULL)
  AND (CASE WHEN regexp_full_match(e.broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(e.broadcast_date, '%d/%m/%Y')::DATE END)
      >= :as_of - 1
  AND (CASE WHEN regexp_full_match(e.broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(e.broadcast_date, '%d/%m/%Y')::DATE END)
      < :as_of + :days
