-- Feed ids received more than once, with their distinct versions.
WITH versions AS (SELECT *, count(*) AS copies FROM epg_record GROUP BY ALL)
SELECT broadcast_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions, max(date_created) AS latest_created,
       count(DISTINCT title_vi) > 1 AS title_vi_changed
FROM versions GROUP BY broadcast_id HAVING sum(copies) > 1
