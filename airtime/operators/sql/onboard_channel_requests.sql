-- Requests accepted unless the name exists or was requested earlier; accepted ones numbered after the maxima.
WITH r AS (
  SELECT *, lower(trim(strip_accents(replace(replace(channel_name, 'đ', 'd'), 'Đ', 'D')))) AS k FROM channel_request
), existing AS (
  SELECT DISTINCT lower(trim(strip_accents(replace(replace(servicename, 'đ', 'd'), 'Đ', 'D')))) AS k FROM channel_service
), decided AS (
  SELECT r.*, CASE WHEN r.k IN (SELECT k FROM existing) THEN 'exists'
                   WHEN r.request_id > min(r.request_id) OVER (PARTITION BY r.k) THEN 'repeated' END AS reason
  FROM r
), ranked AS (
  SELECT request_id, row_number() OVER (ORDER BY request_id) AS rk FROM decided WHERE reason IS NULL
)
SELECT j.request_id, j.channel_name, j.reason IS NULL AS accepted, j.reason,
       (SELECT max(channelid) FROM channel_service) + x.rk AS channelid,
       (SELECT max(serviceid) FROM channel_service) + x.rk AS serviceid,
       CASE WHEN j.reason IS NULL THEN '3RD' END AS source,
       CASE WHEN j.reason IS NULL THEN 'N' END AS satenabled,
       CASE WHEN j.reason IS NULL THEN 'N' END AS sendingupdated,
       CASE WHEN j.reason IS NULL THEN '' END AS logourl,
       CASE WHEN j.reason IS NULL THEN '' END AS group_sendingott
FROM decided j LEFT JOIN ranked x ON x.request_id = j.request_id
