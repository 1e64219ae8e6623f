-- One row per imported airing: resolved channel, codes, flags and times.
:part(checked_feed)
checked AS (
  SELECT *, list_sort(list_distinct([
      CASE WHEN broadcast_id IS NULL THEN 'null:broadcast_id' END,
      CASE WHEN broadcast_date IS NULL THEN 'null:broadcast_date' END,
      CASE WHEN start_date IS NULL THEN 'null:start_date' END,
      CASE WHEN start_time IS NULL THEN 'null:start_time' END,
      CASE WHEN title_en IS NULL THEN 'null:title_en' END,
      CASE WHEN title_vi IS NULL THEN 'null:title_vi' END,
      CASE WHEN genre_id IS NULL THEN 'null:genre_id' END,
      CASE WHEN from_source IS NULL THEN 'null:from_source' END,
      CASE WHEN channel_name IS NULL AND vfeed <> 'premium' THEN 'null:channel_name' END,
      CASE WHEN program_id IS NULL AND vfeed <> 'premium' THEN 'null:program_id' END,
      CASE WHEN is_rebroadcast IS NULL AND vfeed <> 'premium' THEN 'null:is_rebroadcast' END,
      CASE WHEN date_created IS NULL AND vfeed <> 'premium' THEN 'null:date_created' END,
      CASE WHEN length(broadcast_id) > 100 THEN 'long:broadcast_id' END,
      CASE WHEN length(channel_name) > 100 THEN 'long:channel_name' END,
      CASE WHEN length(broadcast_date) > 10 THEN 'long:broadcast_date' END,
      CASE WHEN length(start_date) > 10 THEN 'long:start_date' END,
      CASE WHEN length(end_date) > 10 THEN 'long:end_date' END,
      CASE WHEN length(start_time) > 8 THEN 'long:start_time' END,
      CASE WHEN length(end_time) > 8 THEN 'long:end_time' END,
      CASE WHEN length(program_id) > CASE WHEN vfeed = 'national' THEN 200 ELSE 255 END THEN 'long:program_id' END,
      CASE WHEN length(title_en) > 124 THEN 'long:title_en' END,
      CASE WHEN length(title_vi) > 124 THEN 'long:title_vi' END,
      CASE WHEN length(subtitle_en) > 124 THEN 'long:subtitle_en' END,
      CASE WHEN length(subtitle_vi) > 124 THEN 'long:subtitle_vi' END,
      CASE WHEN length(summary_en) > 2000 THEN 'long:summary_en' END,
      CASE WHEN length(summary_vi) > 2000 THEN 'long:summary_vi' END,
      CASE WHEN length(short_summary_en) > 1000 THEN 'long:short_summary_en' END,
      CASE WHEN length(short_summary_vi) > 1000 THEN 'long:short_summary_vi' END,
      CASE WHEN length(director) > 500 THEN 'long:director' END,
      CASE WHEN length("cast") > 500 THEN 'long:cast' END,
      CASE WHEN length(genre_id) > 10 THEN 'long:genre_id' END,
      CASE WHEN length(parental_rating) > 5 THEN 'long:parental_rating' END,
      CASE WHEN length(image_url) > 1000 THEN 'long:image_url' END,
      CASE WHEN length(file_id) > 200 THEN 'long:file_id' END,
      CASE WHEN length(from_source) > 20 THEN 'long:from_source' END,
      CASE WHEN length(is_rebroadcast) > 1 THEN 'long:is_rebroadcast' END,
      CASE WHEN length(ott_enabled) > 1 THEN 'long:ott_enabled' END,
      CASE WHEN length(status) > 1 THEN 'long:status' END,
      CASE WHEN length(change_type) > 1 THEN 'long:change_type' END,
      CASE WHEN broadcast_date IS NOT NULL AND _bd IS NULL THEN 'bad_date:broadcast_date' END,
      CASE WHEN start_date IS NOT NULL AND _sd IS NULL THEN 'bad_date:start_date' END,
      CASE WHEN end_date IS NOT NULL AND _ed IS NULL THEN 'bad_date:end_date' END,
      CASE WHEN start_time IS NOT NULL AND _st IS NULL THEN 'bad_time:start_time' END,
      CASE WHEN end_time IS NOT NULL AND _et IS NULL THEN 'bad_time:end_time' END,
      CASE WHEN versions > 1 THEN 'repeated_id' END
  ])) AS reasons
  FROM parsed
),
tagged AS (
  SELECT *, CASE WHEN status = '0' AND _sd BETWEEN :as_of AND :as_of + 8 AND lower(rtrim(strip_accents(replace(replace(channel_name, 'đ', 'd'), 'Đ', 'D')))) IN ('vtv1', 'vtv2', 'vtv3', 'vtv4', 'vtv5', 'vtv6', 'vtv7', 'vtv8', 'vtv9') THEN 'national' END AS feed
  FROM checked WHERE len(reasons) = 0
),
selected AS (SELECT * FROM tagged WHERE feed IS NOT NULL),
names AS (SELECT lower(rtrim(strip_accents(replace(replace(servicename, 'đ', 'd'), 'Đ', 'D')))) AS k, min(channelid) AS cid FROM channel_service GROUP BY 1),
premium_channels AS (
  SELECT channelid, bool_or(coalesce(lower(rtrim(source)) = 'hdvn', false)) AS is_premium
  FROM channel_service GROUP BY channelid
),
resolved AS (
  SELECT s.* REPLACE (CASE WHEN s.channel_id IS NULL OR s.channel_id = 0 THEN coalesce(n.cid, s.channel_id)
                           ELSE s.channel_id END AS channel_id)
  FROM selected s LEFT JOIN names n ON n.k = lower(rtrim(strip_accents(replace(replace(s.channel_name, 'đ', 'd'), 'Đ', 'D'))))
),
repaired AS (
  SELECT r.* REPLACE (CASE WHEN EXISTS (SELECT 1 FROM genre g WHERE lower(rtrim(g.genreid)) = lower(rtrim(r.genre_id)))
                           THEN r.genre_id ELSE '0x0_0x0_0' END AS genre_id)
  FROM resolved r
),
coded AS (
  SELECT *, CASE WHEN program_id IS NULL OR rtrim(program_id) = '0'
                 THEN strip_accents(replace(replace(title_en, 'đ', 'd'), 'Đ', 'D')) || '_' || genre_id
                 ELSE program_id END AS program_code
  FROM repaired
),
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
),
coded_rows AS (SELECT *, lower(rtrim(program_code)) AS k FROM batch WHERE program_code IS NOT NULL),
per_feed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k, feed_rank ORDER BY start_local DESC, broadcast_id DESC) AS rn
    FROM coded_rows) WHERE rn = 1
),
last_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY feed_rank DESC) AS r FROM per_feed) WHERE r = 1),
first_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY feed_rank) AS r FROM per_feed) WHERE r = 1),
known AS (SELECT DISTINCT lower(rtrim(program_code)) AS k FROM program),
fresh AS (
  SELECT f.k, f.program_code, f.from_source, f.date_created, f.feed_rank,
         row_number() OVER (ORDER BY f.feed_rank, f.program_code) AS rk
  FROM first_row f WHERE f.k NOT IN (SELECT k FROM known)
),
new_program AS (
  SELECT p.programid, p.program_code,
         CASE WHEN l.k IS NULL THEN p.genreid ELSE l.genre_id END AS genreid,
         CASE WHEN l.k IS NULL THEN p.title_en ELSE l.title_en END AS title_en,
         CASE WHEN l.k IS NULL THEN p.title_vi ELSE l.title_vi END AS title_vi,
         CASE WHEN l.k IS NULL THEN p.subtitle_en ELSE l.subtitle_en END AS subtitle_en,
         CASE WHEN l.k IS NULL THEN p.subtitle_vi ELSE l.subtitle_vi END AS subtitle_vi,
         CASE WHEN l.k IS NULL THEN p.shortsummary_en ELSE l.short_summary_en END AS shortsummary_en,
         CASE WHEN l.k IS NULL THEN p.shortsummary_vi ELSE l.short_summary_vi END AS shortsummary_vi,
         CASE WHEN l.k IS NULL THEN p.summary_en ELSE l.summary_en END AS summary_en,
         CASE WHEN l.k IS NULL THEN p.summary_vi ELSE l.summary_vi END AS summary_vi,
         CASE WHEN l.k IS NULL THEN p.imageurl ELSE l.image_url END AS imageurl,
         CASE WHEN l.k IS NULL THEN p.director ELSE l.director END AS director,
         CASE WHEN l.k IS NULL THEN p."cast" ELSE l."cast" END AS "cast",
         CASE WHEN l.k IS NULL THEN p.prcode ELSE l.parental_rating END AS prcode,
         CASE WHEN l.k IS NULL THEN p.ott_enabled ELSE l.ott_enabled END AS ott_enabled,
         p.user_created, p.date_created,
         CASE WHEN l.k IS NULL THEN p.date_updated ELSE :now END AS date_updated,
         CASE WHEN l.k IS NULL THEN p.duration ELSE l.duration END AS duration
  FROM program p LEFT JOIN last_row l ON l.k = lower(rtrim(p.program_code))
  UNION ALL
  SELECT (SELECT coalesce(max(programid), 0) FROM program) + f.rk, f.program_code,
         l.genre_id, l.title_en, l.title_vi, l.subtitle_en, l.subtitle_vi, l.short_summary_en, l.short_summary_vi,
         l.summary_en, l.summary_vi, l.image_url, l.director, l."cast", l.parental_rating, l.ott_enabled,
         f.from_source, f.date_created, :now, l.duration
  FROM fresh f JOIN last_row l ON l.k = f.k
),
link AS (
  SELECT b.broadcast_id AS id,
         coalesce((SELECT min(n.programid) FROM new_program n
                   WHERE lower(rtrim(n.program_code)) = lower(rtrim(b.program_code))), 0)::BIGINT AS programid
  FROM batch b
),
export_rows AS (
  SELECT b.broadcast_id, b.broadcast_date, b.channel_id, b.start_date, b.start_time, b.end_date, b.end_time,
         b.stb_start_time, b.stb_end_time, b.unix_start_time, b.unix_end_time, b.duration,
         coalesce(l.programid, 0)::BIGINT AS program_id, b.title_en, b.title_vi, b.subtitle_en, b.subtitle_vi,
         b.short_summary_en, b.short_summary_vi, b.summary_en, b.summary_vi, b.director, b."cast", b.ott_enabled,
         b.image_url, b.is_rebroadcast, b.genre_id, b.parental_rating, b.from_source, b.change_type,
         '0' AS converted, NULL::TIMESTAMP AS dateconverted,
         CASE WHEN coalesce(CASE WHEN b.is_premium THEN b.duration < :threshold ELSE b.duration <= 60 END, false)
              THEN 'D' ELSE b.change_type END AS changetypeex,
         '0' AS generate_json_status, :now AS dateinserted, b.is_premium, b.program_code, b.feed
  FROM batch b LEFT JOIN link l ON l.id = b.broadcast_id
)
SELECT broadcast_id, coalesce(channel_id, 0)::BIGINT AS channel_id, program_code, program_id, change_type,
       changetypeex, unix_start_time, duration
FROM export_rows
