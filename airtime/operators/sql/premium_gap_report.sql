-- Gaps in premium channel timelines per channel and broadcast day, before hole filling.
WITH premium AS (
  SELECT channelid FROM channel_service GROUP BY channelid HAVING bool_or(coalesce(lower(rtrim(source)) = 'hdvn', false))
), kept AS (
  SELECT channel_id, broadcast_id, broadcast_date, stb_start_time AS s, stb_end_time AS e FROM epg_export_data
  WHERE changetypeex IS DISTINCT FROM 'D' AND channel_id IN (SELECT channelid FROM premium)
), scanned AS (
  SELECT *, max(e) OVER w AS run_end, lead(s) OVER w AS next_start
  FROM kept WINDOW w AS (PARTITION BY channel_id ORDER BY s, broadcast_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT channel_id,
       CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END AS broadcast_date,
       count(*) AS n_gaps, sum(epoch(next_start) - epoch(run_end))::BIGINT AS gap_seconds,
       max(epoch(next_start) - epoch(run_end))::BIGINT AS longest_gap_seconds
FROM scanned WHERE next_start > run_end
GROUP BY 1, 2
