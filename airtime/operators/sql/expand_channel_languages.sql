-- A Vietnamese and an English text row for each accepted new channel.
WITH r AS (
  SELECT *, lower(trim(strip_accents(replace(replace(channel_name, 'đ', 'd'), 'Đ', 'D')))) AS k FROM channel_request
), existing AS (
  SELECT DISTINCT lower(trim(strip_accents(replace(replace(servicename, 'đ', 'd'), 'Đ', 'D')))) AS k FROM channel_service
), accepted AS (
  SELECT r.*, (SELECT max(channelid) FROM channel_service) + row_number() OVER (ORDER BY request_id) AS channelid
  FROM r WHERE r.k NOT IN (SELECT k FROM existing)
    AND r.request_id = (SELECT min(q.request_id) FROM r q WHERE q.k = r.k)
)
SELECT channelid, 'vi' AS language, channel_name AS title, summary_vi AS shortsummary, '' AS fullsummary FROM accepted
UNION ALL
SELECT channelid, 'en', channel_name, summary_en, '' FROM accepted
