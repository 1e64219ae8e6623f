WITH pending AS (SELECT DISTINCT * FROM epg_record WHERE status = '0'),
parsed AS (
  SELECT p.*, count(*) OVER (PARTITION BY broadcast_id) AS versions,
         CASE WHEN lower(rtrim(strip_accents(replace(replace(from_source, 'đ', 'd'), 'Đ', 'D')))) = 'hdvn' THEN 'premium'
              WHEN lower(rtrim(strip_accents(replace(replace(channel_name, 'đ', 'd'), 'Đ', 'D')))) IN ('vtv1', 'vtv2', 'vtv3', 'vtv4', 'vtv5', 'vtv6', 'vtv7', 'vtv8', 'vtv9') THEN 'national'
              ELSE 'third_party' END AS vfeed,
         (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) AS _bd, (CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(start_date, '%d/%m/%Y')::DATE END) AS _sd, (CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(end_date, '%d/%m/%Y')::DATE END) AS _ed,
         (CASE WHEN regexp_full_match(start_time, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(start_time, ':', 1) AS INT) <= 23 AND TRY_CAST(split_part(start_time, ':', 2) AS INT) <= 59 AND TRY_CAST(split_part(start_time, ':', 3) AS INT) <= 59 THEN TRY_CAST(split_part(start_time, ':', 1) AS INT) * 3600 + TRY_CAST(split_part(start_time, ':', 2) AS INT) * 60 + TRY_CAST(split_part(start_time, ':', 3) AS INT) END) AS _st, (CASE WHEN regexp_full_match(end_time, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(end_time, ':', 1) AS INT) <= 23 AND TRY_CAST(split_part(end_time, ':', 2) AS INT) <= 59 AND TRY_CAST(split_part(end_time, ':', 3) AS INT) <= 59 THEN TRY_CAST(split_part(end_time, ':', 1) AS INT) * 3600 + TRY_CAST(split_part(end_time, ':', 2) AS INT) * 60 + TRY_CAST(split_part(end_time, ':', 3) AS INT) END) AS _et
  FROM pending p
),
