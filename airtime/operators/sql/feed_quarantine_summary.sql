-- Rejected pending feed rows counted per feed and reason.
WITH pending AS (SELECT DISTINCT * FROM epg_record WHERE status = '0'),
versioned AS (
  SELECT r.*, count(*) OVER (PARTITION BY broadcast_id) AS versions,
         CASE WHEN lower(rtrim(strip_accents(replace(replace(from_source, 'đ', 'd'), 'Đ', 'D')))) = 'hdvn' THEN 'premium'
              WHEN lower(rtrim(strip_accents(replace(replace(channel_name, 'đ', 'd'), 'Đ', 'D'))))
                   IN ('vtv1', 'vtv2', 'vtv3', 'vtv4', 'vtv5', 'vtv6', 'vtv7', 'vtv8', 'vtv9') THEN 'national'
              ELSE 'third_party' END AS feed
  FROM pending r
),
checked AS (
  SELECT broadcast_id, feed, list_sort(list_distinct([
    CASE WHEN broadcast_id IS NULL THEN 'null:broadcast_id' END,
    CASE WHEN broadcast_date IS NULL THEN 'null:broadcast_date' END,
    CASE WHEN start_date IS NULL THEN 'null:start_date' END,
    CASE WHEN start_time IS NULL THEN 'null:start_time' END,
    CASE WHEN title_en IS NULL THEN 'null:title_en' END,
    CASE WHEN title_vi IS NULL THEN 'null:title_vi' END,
    CASE WHEN genre_id IS NULL THEN 'null:genre_id' END,
    CASE WHEN from_source IS NULL THEN 'null:from_source' END,
    CASE WHEN channel_name IS NULL AND feed <> 'premium' THEN 'null:channel_name' END,
    CASE WHEN program_id IS NULL AND feed <> 'premium' THEN 'null:program_id' END,
    CASE WHEN is_rebroadcast IS NULL AND feed <> 'premium' THEN 'null:is_rebroadcast' END,
    CASE WHEN date_created IS NULL AND feed <> 'premium' THEN 'null:date_created' END,
    CASE WHEN length(broadcast_id) > 100 THEN 'long:broadcast_id' END,
    CASE WHEN length(channel_name) > 100 THEN 'long:channel_name' END,
    CASE WHEN length(broadcast_date) > 10 THEN 'long:broadcast_date' END,
    CASE WHEN length(start_date) > 10 THEN 'long:start_date' END,
    CASE WHEN length(end_date) > 10 THEN 'long:end_date' END,
    CASE WHEN length(start_time) > 8 THEN 'long:start_time' END,
    CASE WHEN length(end_time) > 8 THEN 'long:end_time' END,
    CASE WHEN length(program_id) > CASE WHEN feed = 'national' THEN 200 ELSE 255 END THEN 'long:program_id' END,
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
    CASE WHEN broadcast_date IS NOT NULL AND (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) IS NULL THEN 'bad_date:broadcast_date' END,
    CASE WHEN start_date IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(start_date, '%d/%m/%Y')::DATE END) IS NULL THEN 'bad_date:start_date' END,
    CASE WHEN end_date IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(end_date, '%d/%m/%Y')::DATE END) IS NULL THEN 'bad_date:end_date' END,
    CASE WHEN start_time IS NOT NULL AND (CASE WHEN regexp_full_match(start_time, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(start_time, ':', 1) AS INT) <= 23 AND TRY_CAST(split_part(start_time, ':', 2) AS INT) <= 59 AND TRY_CAST(split_part(start_time, ':', 3) AS INT) <= 59 THEN 1 END) IS NULL THEN 'bad_time:start_time' END,
    CASE WHEN end_time IS NOT NULL AND (CASE WHEN regexp_full_match(end_time, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(end_time, ':', 1) AS INT) <= 23 AND TRY_CAST(split_part(end_time, ':', 2) AS INT) <= 59 AND TRY_CAST(split_part(end_time, ':', 3) AS INT) <= 59 THEN 1 END) IS NULL THEN 'bad_time:end_time' END,
    CASE WHEN versions > 1 THEN 'repeated_id' END
  ])) AS reasons
  FROM versioned
)
SELECT feed, reason, count(*) AS n_rows, count(DISTINCT broadcast_id) AS n_ids, min(broadcast_id) AS example_id
FROM (SELECT feed, broadcast_id, unnest(reasons) AS reason FROM checked WHERE len(reasons) > 0)
GROUP BY feed, reason
