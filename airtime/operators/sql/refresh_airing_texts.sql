-- Coming airings whose texts differ from what the catalogue says now.
WITH joined AS (
  SELECT e.broadcast_id, e.title_en AS old_title_en, e.title_vi AS old_title_vi, e.subtitle_en AS old_subtitle_en, e.subtitle_vi AS old_subtitle_vi, e.short_summary_en AS old_short_summary_en, e.short_summary_vi AS old_short_summary_vi, e.summary_en AS old_summary_en, e.summary_vi AS old_summary_vi, e.director AS old_director, e."cast" AS old_cast, e.genre_id AS old_genre_id, e.parental_rating AS old_parental_rating, e.image_url AS old_image_url,
         CASE WHEN regexp_full_match(coalesce(p.title_en, ''), '\s*') THEN e.title_en ELSE p.title_en END AS title_en,
         CASE WHEN regexp_full_match(coalesce(p.title_vi, ''), '\s*') THEN e.title_vi ELSE p.title_vi END AS title_vi,
         CASE WHEN regexp_full_match(coalesce(p.subtitle_en, ''), '\s*') THEN e.subtitle_en ELSE p.subtitle_en END AS subtitle_en,
         CASE WHEN regexp_full_match(coalesce(p.subtitle_vi, ''), '\s*') THEN e.subtitle_vi ELSE p.subtitle_vi END AS subtitle_vi,
         CASE WHEN regexp_full_match(coalesce(p.shortsummary_en, ''), '\s*') THEN e.short_summary_en ELSE p.shortsummary_en END AS short_summary_en,
         CASE WHEN regexp_full_match(coalesce(p.shortsummary_vi, ''), '\s*') THEN e.short_summary_vi ELSE p.shortsummary_vi END AS short_summary_vi,
         CASE WHEN regexp_full_match(coalesce(p.summary_en, ''), '\s*') THEN e.summary_en ELSE p.summary_en END AS summary_en,
         CASE WHEN regexp_full_match(coalesce(p.summary_vi, ''), '\s*') THEN e.summary_vi ELSE p.summary_vi END AS summary_vi,
         CASE WHEN regexp_full_match(coalesce(p.director, ''), '\s*') THEN e.director ELSE p.director END AS director,
         CASE WHEN regexp_full_match(coalesce(p."cast", ''), '\s*') THEN e."cast" ELSE p."cast" END AS "cast",
         CASE WHEN regexp_full_match(coalesce(p.genreid, ''), '\s*') OR lower(rtrim(p.genreid)) = '0x0_0x0_0' THEN e.genre_id ELSE p.genreid END AS genre_id,
         CASE WHEN regexp_full_match(coalesce(p.prcode, ''), '\s*') THEN e.parental_rating ELSE p.prcode END AS parental_rating,
         CASE WHEN regexp_full_match(coalesce(p.imageurl, ''), '\s*') THEN e.image_url ELSE p.imageurl END AS image_url
  FROM epg_export_data e JOIN program p ON p.programid = e.program_id
  WHERE CASE WHEN regexp_full_match(e.broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(e.broadcast_date, '%d/%m/%Y')::DATE END >= :as_of - 1
), compared AS (
  SELECT broadcast_id, title_en, title_vi, list_sort(list_filter([
         CASE WHEN title_en IS DISTINCT FROM old_title_en THEN 'title_en' END,
         CASE WHEN title_vi IS DISTINCT FROM old_title_vi THEN 'title_vi' END,
         CASE WHEN subtitle_en IS DISTINCT FROM old_subtitle_en THEN 'subtitle_en' END,
         CASE WHEN subtitle_vi IS DISTINCT FROM old_subtitle_vi THEN 'subtitle_vi' END,
         CASE WHEN short_summary_en IS DISTINCT FROM old_short_summary_en THEN 'short_summary_en' END,
         CASE WHEN short_summary_vi IS DISTINCT FROM old_short_summary_vi THEN 'short_summary_vi' END,
         CASE WHEN summary_en IS DISTINCT FROM old_summary_en THEN 'summary_en' END,
         CASE WHEN summary_vi IS DISTINCT FROM old_summary_vi THEN 'summary_vi' END,
         CASE WHEN director IS DISTINCT FROM old_director THEN 'director' END,
         CASE WHEN "cast" IS DISTINCT FROM old_cast THEN 'cast' END,
         CASE WHEN genre_id IS DISTINCT FROM old_genre_id THEN 'genre_id' END,
         CASE WHEN parental_rating IS DISTINCT FROM old_parental_rating THEN 'parental_rating' END,
         CASE WHEN image_url IS DISTINCT FROM old_image_url THEN 'image_url' END], lambda x: x IS NOT NULL)) AS changed_columns
  FROM joined
)
SELECT broadcast_id, changed_columns, title_en, title_vi FROM compared WHERE len(changed_columns) > 0
