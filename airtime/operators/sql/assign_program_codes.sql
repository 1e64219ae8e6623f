-- Missing programme codes become the unaccented English title, '_' and the repaired genre.
WITH repaired AS (
  SELECT r.*,
         CASE WHEN EXISTS (SELECT 1 FROM genre g WHERE lower(rtrim(g.genreid)) = lower(rtrim(r.genre_id)))
              THEN r.genre_id ELSE '0x0_0x0_0' END AS genre_fixed
  FROM epg_record r
)
SELECT broadcast_id,
       CASE WHEN program_id IS NULL OR rtrim(program_id) = '0'
            THEN strip_accents(replace(replace(title_en, 'đ', 'd'), 'Đ', 'D')) || '_' || genre_fixed
            ELSE program_id END AS program_code
FROM repaired
