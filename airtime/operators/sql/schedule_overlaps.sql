-- Pairs of kept airings on one channel whose intervals intersect with positive length.
WITH kept AS (SELECT channel_id, broadcast_id, stb_start_time AS s, stb_end_time AS e FROM epg_export_data
              WHERE changetypeex IS DISTINCT FROM 'D')
SELECT a.channel_id, a.broadcast_id AS first_id, b.broadcast_id AS second_id,
       (epoch(least(a.e, b.e)) - epoch(greatest(a.s, b.s)))::BIGINT AS overlap_seconds
FROM kept a JOIN kept b ON a.channel_id = b.channel_id AND a.broadcast_id < b.broadcast_id
WHERE least(a.e, b.e) > greatest(a.s, b.s)
