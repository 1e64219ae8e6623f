-- The first 200 premium selections by real start date, start time and broadcast id.
WITH sel AS (
  SELECT broadcast_id,
    CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(start_date, '%d/%m/%Y')::DATE END AS sd,
    CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(end_date, '%d/%m/%Y')::DATE END AS ed,
    CASE WHEN regexp_full_match(start_time, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
          AND TRY_CAST(split_part(start_time, ':', 1) AS INT) <= 23 AND TRY_CAST(split_part(start_time, ':', 2) AS INT) <= 59
          AND TRY_CAST(split_part(start_time, ':', 3) AS INT) <= 59
         THEN TRY_CAST(split_part(start_time, ':', 1) AS INT) * 3600 + TRY_CAST(split_part(start_time, ':', 2) AS INT) * 60
              + TRY_CAST(split_part(start_time, ':', 3) AS INT) END AS st,
    CASE WHEN regexp_full_match(end_time, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
          AND TRY_CAST(split_part(end_time, ':', 1) AS INT) <= 23 AND TRY_CAST(split_part(end_time, ':', 2) AS INT) <= 59
          AND TRY_CAST(split_part(end_time, ':', 3) AS INT) <= 59
         THEN TRY_CAST(split_part(end_time, ':', 1) AS INT) * 3600 + TRY_CAST(split_part(end_time, ':', 2) AS INT) * 60
              + TRY_CAST(split_part(end_time, ':', 3) AS INT) END AS et,
    status, from_source
  FROM epg_record
), premium AS (
  SELECT * FROM sel
  WHERE status = '0' AND sd BETWEEN :as_of AND :as_of + 8
    AND lower(rtrim(strip_accents(replace(replace(from_source, 'đ', 'd'), 'Đ', 'D')))) = 'hdvn'
    AND (ed - sd) * 86400 + et - st >= 180
)
SELECT broadcast_id, sd AS start_date, rank::INT AS rank FROM (
  SELECT broadcast_id, sd, row_number() OVER (ORDER BY sd, st, broadcast_id) AS rank FROM premium
) WHERE rank <= 200
