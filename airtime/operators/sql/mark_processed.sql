-- The feed table with batch airings marked processed and their channel and genre written back.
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
SELECT r.broadcast_id, r.channel_name,
       CASE WHEN b.broadcast_id IS NOT NULL THEN b.channel_id ELSE r.channel_id END AS channel_id,
       r.broadcast_date, r.start_date, r.start_time, r.end_date, r.end_time, r.program_id, r.is_rebroadcast,
       r.title_en, r.title_vi, r.subtitle_en, r.subtitle_vi, r.summary_en, r.summary_vi, r.short_summary_en,
       r.short_summary_vi, r.director, r."cast",
       CASE WHEN b.broadcast_id IS NOT NULL THEN b.genre_id ELSE r.genre_id END AS genre_id,
       r.ott_enabled, r.parental_rating, r.image_url, r.date_created, r.date_updated,
       CASE WHEN b.broadcast_id IS NOT NULL THEN '1' ELSE r.status END AS status,
       r.file_id, r.from_source, r.change_type
FROM epg_record r LEFT JOIN batch b ON b.broadcast_id = r.broadcast_id
