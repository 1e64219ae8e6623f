-- Website programme rows per enabled site, in the site's language.
WITH web AS (SELECT DISTINCT channelid FROM channel_service WHERE webenabled = 'Y' AND source IS NOT NULL),
ids AS (
  SELECT DISTINCT program_id FROM epg_export_data
  WHERE changetypeex = 'C' AND channel_id IN (SELECT channelid FROM web) AND (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) >= :as_of - 1
),
selected AS (SELECT program_id, 70000 + row_number() OVER (ORDER BY program_id) AS epgid FROM ids),
sites AS (SELECT DISTINCT siteid FROM web_channel_mapping WHERE web_enabled = 'Y'),
labels AS (SELECT lower(rtrim(genreid)) AS k, min(label_vi) AS lv, min(label_en) AS le FROM genre GROUP BY 1),
web_programs AS (
  SELECT s.siteid, p.programid AS program_code, x.epgid,
         CASE WHEN s.siteid = 1 THEN p.title_vi ELSE p.title_en END AS name,
         CASE WHEN s.siteid = 1 THEN p.summary_vi ELSE p.summary_en END AS description,
         p.imageurl AS images, NULL::VARCHAR AS trailers,
         CASE WHEN s.siteid = 1 THEN l.lv ELSE l.le END AS genres,
         NULL::VARCHAR AS episode, NULL::VARCHAR AS isfeatured,
         sha256(concat_ws(chr(1), s.siteid::VARCHAR, p.programid::VARCHAR)) AS h,
         p.date_created AS createdon, coalesce(p.date_updated, p.date_created) AS updatedon, 0::BIGINT AS isdeleted,
         strip_accents(replace(replace(regexp_replace(p.title_en, '^\s+|\s+$', '', 'g'), 'đ', 'd'), 'Đ', 'D')) AS slug,
         CASE WHEN s.siteid = 1 THEN p.shortsummary_vi ELSE p.shortsummary_en END AS shortdescription,
         CASE WHEN s.siteid = 1 THEN p.subtitle_vi ELSE p.subtitle_en END AS subtitle,
         p.director, p."cast", CASE WHEN p.ott_enabled = 'Y' THEN 1 ELSE 0 END::BIGINT AS isottenabled,
         p.prcode AS parentalrating, s.siteid::BIGINT AS isrebroadcast
  FROM selected x JOIN program p ON p.programid = x.program_id
  LEFT JOIN labels l ON l.k = lower(rtrim(p.genreid))
  CROSS JOIN sites s
)
SELECT siteid, program_code, epgid, name, description, images, trailers, genres, episode, isfeatured,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS guid, createdon, updatedon, isdeleted, slug, shortdescription, subtitle, director, "cast",
       isottenabled, parentalrating, isrebroadcast
FROM web_programs
