-- Airings without a usable title per OTT service.
WITH services AS (
  SELECT DISTINCT servicename, channelid FROM channel_service
  WHERE ottenabled = 'Y' AND NOT contains(lower(servicename), 'usp')
    AND source IS NOT NULL AND group_sendingott IS NOT NULL AND servicename IS NOT NULL AND servicetype IS NOT NULL
), win AS (
  SELECT * FROM epg_export_data
  WHERE (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END)
        >= :as_of - 1
    AND (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END)
        < :as_of + :days
)
SELECT s.servicename,
       count(*) FILTER (WHERE (w.title_en IS NULL OR regexp_replace(w.title_en, '\s', '', 'g') = '')
                          AND (w.title_vi IS NULL OR regexp_replace(w.title_vi, '\s', '', 'g') = '')) AS n_blank,
       count(*) FILTER (WHERE (w.title_en IS NULL OR regexp_replace(w.title_en, '\s', '', 'g') = '')
                          AND (w.title_vi IS NULL OR regexp_replace(w.title_vi, '\s', '', 'g') = '')) > 0 AS withheld
FROM win w JOIN services s ON s.channelid = w.channel_id
GROUP BY s.servicename
