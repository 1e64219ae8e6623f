-- Window rows with cleaned texts, language fall-back, genre labels and absolute image URLs.
WITH win AS (SELECT * FROM epg_export_data WHERE (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) >= :as_of - 1 AND (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) < :as_of + :days),
cleaned AS (
  SELECT broadcast_id, genre_id, image_url,
         nullif(regexp_replace(regexp_replace(title_en, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS te, nullif(regexp_replace(regexp_replace(title_vi, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS tv,
         nullif(regexp_replace(regexp_replace(subtitle_en, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS se, nullif(regexp_replace(regexp_replace(subtitle_vi, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS sv,
         nullif(regexp_replace(regexp_replace(short_summary_en, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS he, nullif(regexp_replace(regexp_replace(short_summary_vi, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS hv
  FROM win
), labels AS (
  SELECT lower(rtrim(genreid)) AS k, min(label_en) AS le, min(label_vi) AS lv FROM genre GROUP BY 1
)
SELECT c.broadcast_id, coalesce(te, tv) AS title_en, coalesce(tv, te) AS title_vi,
       coalesce(se, sv) AS subtitle_en, coalesce(sv, se) AS subtitle_vi,
       coalesce(he, hv) AS short_summary_en, coalesce(hv, he) AS short_summary_vi,
       l.le AS genre_en, l.lv AS genre_vi,
       CASE WHEN image_url IS NULL OR image_url = '' THEN NULL
            WHEN lower(image_url) LIKE 'http://%' OR lower(image_url) LIKE 'https://%' THEN image_url
            ELSE :image_host || image_url END AS image_url
FROM cleaned c LEFT JOIN labels l ON l.k = lower(rtrim(c.genre_id))
