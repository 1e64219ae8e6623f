-- Non-premium airings whose start date differs from the broadcast date are marked deleted.
WITH names AS (
  SELECT lower(rtrim(strip_accents(replace(replace(servicename, 'đ', 'd'), 'Đ', 'D')))) AS k, min(channelid) AS cid
  FROM channel_service GROUP BY 1
), premium AS (
  SELECT channelid, bool_or(coalesce(lower(rtrim(source)) = 'hdvn', false)) AS is_premium
  FROM channel_service GROUP BY channelid
), resolved AS (
  SELECT r.*,
         CASE WHEN r.channel_id IS NULL OR r.channel_id = 0 THEN coalesce(n.cid, r.channel_id) ELSE r.channel_id END AS cid
  FROM epg_record r
  LEFT JOIN names n ON n.k = lower(rtrim(strip_accents(replace(replace(r.channel_name, 'đ', 'd'), 'Đ', 'D'))))
)
SELECT x.broadcast_id, x.cid AS channel_id,
       CASE WHEN NOT coalesce(p.is_premium, false)
             AND coalesce((CASE WHEN regexp_full_match(x.broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(x.broadcast_date, '%d/%m/%Y')::DATE END)
                        <> (CASE WHEN regexp_full_match(x.start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(x.start_date, '%d/%m/%Y')::DATE END), false)
            THEN 'D' ELSE x.change_type END AS change_type
FROM resolved x
LEFT JOIN premium p ON p.channelid = x.cid
