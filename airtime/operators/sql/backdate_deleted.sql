-- Deleted window rows moved to local date as_of - 2, keeping the local time of day and the length.
WITH win AS (
  SELECT *, stb_start_time + to_seconds(:offset_seconds) AS local_start FROM epg_export_data WHERE (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) >= :as_of - 1 AND (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) < :as_of + :days
)
SELECT broadcast_id,
       CASE WHEN changetypeex = 'D'
            THEN (:as_of - 2)::TIMESTAMP + (local_start - date_trunc('day', local_start)) - to_seconds(:offset_seconds)
            ELSE stb_start_time END AS stb_start_time,
       CASE WHEN changetypeex = 'D'
            THEN (:as_of - 2)::TIMESTAMP + (local_start - date_trunc('day', local_start)) - to_seconds(:offset_seconds)
                 + (stb_end_time - stb_start_time)
            ELSE stb_end_time END AS stb_end_time
FROM win
