-- The 35-column export row of each batch airing.
:part(checked_feed)
:part(cleaned_feed)
batch AS (
  SELECT c.* REPLACE (CASE WHEN NOT coalesce(p.is_premium, false) AND coalesce(c._bd <> c._sd, false) THEN 'D'
                           ELSE c.change_type END AS change_type),
         coalesce(p.is_premium, false) AS is_premium,
         0 AS feed_rank,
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
SELECT * EXCLUDE (is_premium, program_code, feed) REPLACE (change_type AS changetypeex) FROM export_rows
