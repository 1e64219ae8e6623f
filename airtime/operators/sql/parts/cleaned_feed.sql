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
  SELECT *, CASE WHEN status = '0' AND _sd BETWEEN :as_of AND :as_of + 8 AND lower(rtrim(strip_accents(replace(replace(from_source, 'đ', 'd'), 'Đ', 'D')))) = 'hdvn' AND (_ed - _sd) * 86400 + _et - _st >= 180 THEN 'premium'
              WHEN status = '0' AND _sd BETWEEN :as_of AND :as_of + 8 AND lower(rtrim(strip_accents(replace(replace(channel_name, 'đ', 'd'), 'Đ', 'D')))) IN ('vtv1', 'vtv2', 'vtv3', 'vtv4', 'vtv5', 'vtv6', 'vtv7', 'vtv8', 'vtv9') THEN 'national'
              WHEN status = '0' AND _sd BETWEEN :as_of AND :as_of + 8 AND lower(rtrim(strip_accents(replace(replace(from_source, 'đ', 'd'), 'Đ', 'D')))) <> 'hdvn' AND channel_name IS NOT NULL AND lower(rtrim(strip_accents(replace(replace(channel_name, 'đ', 'd'), 'Đ', 'D')))) NOT IN ('vtv1', 'vtv2', 'vtv3', 'vtv4', 'vtv5', 'vtv6', 'vtv7', 'vtv8', 'vtv9') THEN 'third_party' END AS feed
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
