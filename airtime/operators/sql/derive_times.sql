-- UTC set-top-box times, epoch seconds and duration from the feed's local date and time text.
WITH parsed AS (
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
              + TRY_CAST(split_part(end_time, ':', 3) AS INT) END AS et
  FROM epg_record
)
SELECT broadcast_id,
       sd::TIMESTAMP + to_seconds(st - :offset_seconds) AS stb_start_time,
       ed::TIMESTAMP + to_seconds(et - :offset_seconds) AS stb_end_time,
       (sd - DATE '1970-01-01')::BIGINT * 86400 + st - :offset_seconds AS unix_start_time,
       (ed - DATE '1970-01-01')::BIGINT * 86400 + et - :offset_seconds AS unix_end_time,
       ((ed - DATE '1970-01-01')::BIGINT * 86400 + et) - ((sd - DATE '1970-01-01')::BIGINT * 86400 + st) AS duration
FROM parsed
