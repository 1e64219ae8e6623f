-- Premium services' kept airings stretched to the next start when it is later than every end so far.
WITH services AS (
  SELECT DISTINCT servicename, channelid FROM channel_service
  WHERE ottenabled = 'Y' AND NOT contains(lower(servicename), 'usp')
    AND source IS NOT NULL AND group_sendingott IS NOT NULL AND servicename IS NOT NULL AND servicetype IS NOT NULL
), premium_names AS (
  SELECT DISTINCT s.servicename FROM services s
  WHERE s.channelid IN (SELECT channelid FROM channel_service GROUP BY channelid
                        HAVING bool_or(coalesce(lower(rtrim(source)) = 'hdvn', false)))
), sliced AS (
  SELECT s.servicename, w.broadcast_id, w.stb_start_time, w.stb_end_time, w.changetypeex
  FROM epg_export_data w JOIN services s ON s.channelid = w.channel_id
  WHERE (CASE WHEN regexp_full_match(w.broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(w.broadcast_date, '%d/%m/%Y')::DATE END)
        >= :as_of - 1
    AND (CASE WHEN regexp_full_match(w.broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(w.broadcast_date, '%d/%m/%Y')::DATE END)
        < :as_of + :days
), target AS (
  SELECT *, max(stb_end_time) OVER w AS run_end, lead(stb_start_time) OVER w AS next_start
  FROM sliced
  WHERE servicename IN (SELECT servicename FROM premium_names) AND changetypeex IS DISTINCT FROM 'D'
  WINDOW w AS (PARTITION BY servicename ORDER BY stb_start_time, broadcast_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), filled AS (
  SELECT servicename, broadcast_id, stb_start_time,
         CASE WHEN next_start > run_end THEN next_start ELSE stb_end_time END AS stb_end_time FROM target
  UNION ALL
  SELECT servicename, broadcast_id, stb_start_time, stb_end_time FROM sliced
  WHERE NOT (servicename IN (SELECT servicename FROM premium_names) AND changetypeex IS DISTINCT FROM 'D')
)
SELECT servicename, broadcast_id, stb_start_time, stb_end_time,
       (epoch(stb_end_time) - epoch(stb_start_time))::BIGINT AS duration
FROM filled
