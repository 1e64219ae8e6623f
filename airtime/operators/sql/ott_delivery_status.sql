-- Last delivery, its age and acknowledgement, and unsent window rows per OTT service and partner.
WITH services AS (
  SELECT DISTINCT servicename, channelid FROM channel_service
  WHERE ottenabled = 'Y' AND NOT contains(lower(servicename), 'usp')
    AND source IS NOT NULL AND group_sendingott IS NOT NULL AND servicename IS NOT NULL AND servicetype IS NOT NULL
), pairs AS (
  SELECT servicename, unnest(:partners) AS partner FROM (SELECT DISTINCT servicename FROM services)
), unsent AS (
  SELECT s.servicename, count(*) AS n FROM services s JOIN epg_export_data e ON e.channel_id = s.channelid
  WHERE e.generate_json_status = '0'
    AND (CASE WHEN regexp_full_match(e.broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(e.broadcast_date, '%d/%m/%Y')::DATE END)
        >= :as_of - 1
    AND (CASE WHEN regexp_full_match(e.broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(e.broadcast_date, '%d/%m/%Y')::DATE END)
        < :as_of + :days
  GROUP BY s.servicename
), trace AS (
  SELECT DISTINCT lower(rtrim(strip_accents(replace(replace(channel_name, 'đ', 'd'), 'Đ', 'D')))) AS nk,
         lower(rtrim(partner)) AS pk, traceid, created, ack
  FROM epg_export_to_ott_trace
), last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY nk, pk ORDER BY traceid DESC, created DESC,
                                 CASE ack WHEN 'I' THEN 2 WHEN 'P' THEN 1 ELSE 0 END DESC) AS rn FROM trace) WHERE rn = 1
)
SELECT p.servicename, p.partner, l.traceid AS last_traceid, l.created AS last_created, l.ack AS last_ack,
       date_diff('hour', date_trunc('hour', l.created), date_trunc('hour', :now))::BIGINT AS age_hours,
       coalesce(u.n, 0)::BIGINT AS unsent_rows
FROM pairs p
LEFT JOIN last l ON l.nk = lower(rtrim(strip_accents(replace(replace(p.servicename, 'đ', 'd'), 'Đ', 'D'))))
                AND l.pk = lower(rtrim(p.partner))
LEFT JOIN unsent u ON u.servicename = p.servicename
