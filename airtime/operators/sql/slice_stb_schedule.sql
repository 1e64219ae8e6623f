-- Publishable window rows of satellite channels with cleaned titles.
WITH channels AS (SELECT channelid FROM channel_service WHERE satenabled = 'Y' GROUP BY channelid),
win AS (SELECT * FROM epg_export_data WHERE changetypeex = 'C' AND (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) >= :as_of - 1 AND (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) < :as_of + :days)
SELECT w.channel_id AS channelid, w.broadcast_id, w.stb_start_time, w.stb_end_time,
       coalesce(nullif(regexp_replace(regexp_replace(w.title_en, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ''), nullif(regexp_replace(regexp_replace(w.title_vi, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '')) AS title_en,
       coalesce(nullif(regexp_replace(regexp_replace(w.title_vi, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ''), nullif(regexp_replace(regexp_replace(w.title_en, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '')) AS title_vi
FROM win w WHERE w.channel_id IN (SELECT channelid FROM channels)
