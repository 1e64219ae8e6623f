-- Missing channel ids filled from the service whose folded name matches.
WITH names AS (
  SELECT lower(rtrim(strip_accents(replace(replace(servicename, 'đ', 'd'), 'Đ', 'D')))) AS k, min(channelid) AS cid
  FROM channel_service GROUP BY 1
)
SELECT r.broadcast_id, r.channel_name,
       CASE WHEN r.channel_id IS NULL OR r.channel_id = 0 THEN coalesce(n.cid, r.channel_id) ELSE r.channel_id END AS channel_id
FROM epg_record r
LEFT JOIN names n ON n.k = lower(rtrim(strip_accents(replace(replace(r.channel_name, 'đ', 'd'), 'Đ', 'D'))))
