-- Feed channel names without a channel id that match no service name.
WITH names AS (
  SELECT DISTINCT lower(rtrim(strip_accents(replace(replace(servicename, 'đ', 'd'), 'Đ', 'D')))) AS k FROM channel_service
), missing AS (
  SELECT *, lower(rtrim(strip_accents(replace(replace(channel_name, 'đ', 'd'), 'Đ', 'D')))) AS k
  FROM epg_record WHERE channel_id IS NULL OR channel_id = 0
)
SELECT k AS name_key, count(*) AS n_rows, count(DISTINCT channel_name) AS n_spellings,
       min(date_created) AS first_seen, max(date_created) AS last_seen
FROM missing WHERE k IS NULL OR k NOT IN (SELECT k FROM names)
GROUP BY k
