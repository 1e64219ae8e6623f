-- Length of the union of each channel's kept airings per broadcast day, overlaps counted once.
WITH kept AS (
  SELECT channel_id,
         CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END AS broadcast_date,
         broadcast_id, stb_start_time AS s, stb_end_time AS e
  FROM epg_export_data WHERE changetypeex IS DISTINCT FROM 'D'
), scanned AS (
  SELECT *, max(e) OVER (PARTITION BY channel_id, broadcast_date ORDER BY s, broadcast_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM kept
)
SELECT channel_id, broadcast_date, count(*) AS n_airings,
       coalesce(sum(greatest(0, epoch(e) - epoch(greatest(s, coalesce(prev_end, s))))), 0)::BIGINT AS covered_seconds,
       coalesce(sum(greatest(0, epoch(e) - epoch(greatest(s, coalesce(prev_end, s))))), 0)::BIGINT / 86400.0 AS coverage
FROM scanned GROUP BY channel_id, broadcast_date
