-- Pending rows of national channels VTV1 to VTV9, any source, starting in [as_of, as_of + 8].
SELECT *
FROM epg_record
WHERE status = '0'
  AND (CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(start_date, '%d/%m/%Y')::DATE END)
      BETWEEN :as_of AND :as_of + 8
  AND lower(rtrim(strip_accents(replace(replace(channel_name, 'đ', 'd'), 'Đ', 'D'))))
      IN ('vtv1', 'vtv2', 'vtv3', 'vtv4', 'vtv5', 'vtv6', 'vtv7', 'vtv8', 'vtv9')
