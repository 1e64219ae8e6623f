-- What each channel airs over the import horizon: the cleaned batch without hidden airings.
:part(checked_feed)
:part(cleaned_feed)
batch AS (
  SELECT c.* REPLACE (CASE WHEN NOT coalesce(p.is_premium, false) AND coalesce(c._bd <> c._sd, false) THEN 'D'
                           ELSE c.change_type END AS change_type),
         coalesce(p.is_premium, false) AS is_premium,
         CASE c.feed WHEN 'premium' THEN 0 WHEN 'national' THEN 1 ELSE 2 END AS feed_rank,
         c._sd::TIMESTAMP + to_seconds(c._st) AS start_local,
         c._ed::TIMESTAMP + to_seconds(c._et) AS end_local,
         c._sd::TIMESTAMP + to_seconds(c._st - :offset_seconds) AS stb_start_time,
         c._ed::TIMESTAMP + to_seconds(c._et - :offset_seconds) AS stb_end_time,
         (c._sd - DATE '1970-01-01')::BIGINT * 86400 + c._st - :offset_seconds AS unix_start_time,
         (c._ed - DATE '1970-01-01')::BIGINT * 86400 + c._et - :offset_seconds AS unix_end_time,
         ((c._ed - c._sd)::BIGINT * 86400 + c._et - c._st) AS duration
  FROM coded c LEFT JOIN premium_channels p ON p.channelid = c.channel_id
)
SELECT broadcast_id, channel_id, start_local, end_local, title_en, title_vi, program_code
FROM batch
WHERE change_type = 'C'
  AND NOT coalesce(CASE WHEN is_premium THEN duration < :threshold ELSE duration <= 60 END, false)
