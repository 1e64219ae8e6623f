-- Airings without a programme, and the catalogue's smallest programme with the same titles and genre.
WITH fitting AS (
  SELECT nullif(lower(strip_accents(replace(replace(trim(regexp_replace(title_en, '\s+', ' ', 'g')), 'đ', 'd'), 'Đ', 'D'))), '') AS en,
         nullif(lower(strip_accents(replace(replace(trim(regexp_replace(title_vi, '\s+', ' ', 'g')), 'đ', 'd'), 'Đ', 'D'))), '') AS vi,
         lower(rtrim(genreid)) AS genre, min(programid) AS programid, count(*) AS n
  FROM program GROUP BY ALL
), waiting AS (
  SELECT broadcast_id, nullif(lower(strip_accents(replace(replace(trim(regexp_replace(title_en, '\s+', ' ', 'g')), 'đ', 'd'), 'Đ', 'D'))), '') AS en,
         nullif(lower(strip_accents(replace(replace(trim(regexp_replace(title_vi, '\s+', ' ', 'g')), 'đ', 'd'), 'Đ', 'D'))), '') AS vi,
         lower(rtrim(genre_id)) AS genre
  FROM epg_export_data WHERE program_id = 0
)
SELECT broadcast_id, coalesce(programid, 0)::BIGINT AS program_id, coalesce(n, 0) AS n_matches
FROM waiting LEFT JOIN fitting USING (en, vi, genre)
