-- Highest delivery trace id per OTT service name and partner, 0 when none.
WITH services AS (
  SELECT DISTINCT servicename FROM channel_service
  WHERE ottenabled = 'Y' AND NOT contains(lower(servicename), 'usp')
    AND source IS NOT NULL AND group_sendingott IS NOT NULL AND servicename IS NOT NULL AND servicetype IS NOT NULL
), pairs AS (
  SELECT servicename, unnest(:partners) AS partner FROM services
)
SELECT p.servicename, p.partner,
       coalesce((SELECT max(t.traceid) FROM epg_export_to_ott_trace t
                 WHERE lower(rtrim(t.channel_name)) = lower(rtrim(p.servicename))
                   AND lower(rtrim(t.partner)) = lower(rtrim(p.partner))), 0)::BIGINT AS max_traceid
FROM pairs p
