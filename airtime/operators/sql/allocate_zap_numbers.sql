-- The next remote-control number on every box type for each accepted new channel, in request order.
WITH r AS (
  SELECT *, lower(trim(strip_accents(replace(replace(channel_name, 'đ', 'd'), 'Đ', 'D')))) AS k FROM channel_request
), existing AS (
  SELECT DISTINCT lower(trim(strip_accents(replace(replace(servicename, 'đ', 'd'), 'Đ', 'D')))) AS k FROM channel_service
), accepted AS (
  SELECT r.*, row_number() OVER (ORDER BY request_id) AS rk
  FROM r WHERE r.k NOT IN (SELECT k FROM existing)
    AND r.request_id = (SELECT min(q.request_id) FROM r q WHERE q.k = r.k)
), tops AS (SELECT stbtype, max(zapnumber) AS top FROM channel_zap GROUP BY stbtype)
SELECT a.channel_name AS servicename, t.stbtype, (t.top + a.rk)::BIGINT AS zapnumber,
       (SELECT max(channelid) FROM channel_service) + a.rk AS channelid, a.srv_type AS servicetype
FROM accepted a, tops t
