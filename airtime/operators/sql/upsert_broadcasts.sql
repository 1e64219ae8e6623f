-- The broadcast table after inserting unseen batch airings and overwriting known ones.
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
SELECT id, isrebroadcast, channelid, broadcastdate, startdate, starttime, enddate, endtime, programid, imageurl,
       datecreated, dateupdated, usercreated, change_type
FROM broadcast WHERE id NOT IN (SELECT broadcast_id FROM batch)
UNION ALL
SELECT b.broadcast_id, b.is_rebroadcast, coalesce(b.channel_id, 0), b.broadcast_date, b.start_date, b.start_time, b.end_date,
       b.end_time, 0::BIGINT, b.image_url, b.date_created, b.date_updated,
       CASE WHEN o.id IS NOT NULL THEN o.usercreated ELSE b.from_source END, b.change_type
FROM batch b LEFT JOIN broadcast o ON o.id = b.broadcast_id
