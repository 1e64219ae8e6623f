-- One row per satellite channel file: name, event count and first start and last end after hole filling.
WITH channels AS (SELECT channelid, min(servicename) AS xml_name FROM channel_service WHERE satenabled = 'Y' GROUP BY channelid),
premium AS (SELECT channelid FROM channel_service GROUP BY channelid HAVING bool_or(coalesce(lower(rtrim(source)) = 'hdvn', false))),
win AS (
  SELECT w.channel_id AS channelid, w.broadcast_id, w.stb_start_time AS s, w.stb_end_time AS e
  FROM epg_export_data w
  WHERE w.changetypeex = 'C' AND (CASE WHEN regexp_full_match(w.broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(w.broadcast_date, '%d/%m/%Y')::DATE END) >= :as_of - 1 AND (CASE WHEN regexp_full_match(w.broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(w.broadcast_date, '%d/%m/%Y')::DATE END) < :as_of + :days
    AND w.channel_id IN (SELECT channelid FROM channels)
), scanned AS (
  SELECT *, max(e) OVER w AS run_end, lead(s) OVER w AS next_start FROM win
  WINDOW w AS (PARTITION BY channelid ORDER BY s, broadcast_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), filled AS (
  SELECT channelid, s, CASE WHEN channelid IN (SELECT channelid FROM premium) AND next_start > run_end
                            THEN next_start ELSE e END AS e
  FROM scanned
)
SELECT f.channelid, c.xml_name, count(*) AS n_events, min(f.s) AS first_start_utc, max(f.e) AS last_end_utc
FROM filled f JOIN channels c ON c.channelid = f.channelid
GROUP BY f.channelid, c.xml_name
