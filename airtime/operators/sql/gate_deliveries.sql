-- Send or hold per OTT service and partner, by changes, last acknowledgement and its age.
WITH services AS (
  SELECT DISTINCT servicename, channelid FROM channel_service
  WHERE ottenabled = 'Y' AND NOT contains(lower(servicename), 'usp')
    AND source IS NOT NULL AND group_sendingott IS NOT NULL AND servicename IS NOT NULL AND servicetype IS NOT NULL
), pairs AS (
  SELECT servicename, unnest(:partners) AS partner FROM (SELECT DISTINCT servicename FROM services)
), changed AS (
  SELECT DISTINCT s.servicename FROM services s JOIN epg_export_data e ON e.channel_id = s.channelid
  WHERE e.generate_json_status = '0'
    AND (CASE WHEN regexp_full_match(e.broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(e.broadcast_date, '%d/%m/%Y')::DATE END)
        >= :as_of - 1
    AND (CASE WHEN regexp_full_match(e.broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(e.broadcast_date, '%d/%m/%Y')::DATE END)
        < :as_of + :days
), trace AS (
  SELECT DISTINCT lower(rtrim(strip_accents(replace(replace(channel_name, 'đ', 'd'), 'Đ', 'D')))) AS nk,
         lower(rtrim(partner)) AS pk, traceid, created, ack
  FROM epg_export_to_ott_trace
), last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY nk, pk ORDER BY traceid DESC, created DESC,
                                 CASE ack WHEN 'I' THEN 2 WHEN 'P' THEN 1 ELSE 0 END DESC) AS rn FROM trace) WHERE rn = 1
), joined AS (
  SELECT p.servicename, p.partner, c.servicename IS NOT NULL AS is_changed, l.traceid, l.ack,
         date_diff('hour', date_trunc('hour', l.created), date_trunc('hour', :now)) AS age
  FROM pairs p
  LEFT JOIN changed c ON c.servicename = p.servicename
  LEFT JOIN last l ON l.nk = lower(rtrim(strip_accents(replace(replace(p.servicename, 'đ', 'd'), 'Đ', 'D'))))
                  AND l.pk = lower(rtrim(p.partner))
), decided AS (
  SELECT *,
    CASE WHEN :force = 'Y' THEN true
         WHEN :force = 'N' THEN is_changed AND coalesce(traceid IS NULL OR ack = 'P' OR (ack = 'I' AND age > 3), false)
         ELSE false END AS send
  FROM joined
)
SELECT servicename, partner, send,
       CASE WHEN NOT send THEN NULL
            WHEN :force = 'N' AND traceid IS NOT NULL AND ack = 'I' AND age > 3 THEN 1
            ELSE :days END::INT AS days
FROM decided
