-- Streaming-enabled services without USP in the name; with no filters every filtered column must be filled.
SELECT DISTINCT serviceid, channelid, servicename, servicetype, source, group_sendingott
FROM channel_service
WHERE ottenabled = 'Y' AND NOT contains(lower(servicename), 'usp')
  AND source IS NOT NULL AND group_sendingott IS NOT NULL AND servicename IS NOT NULL AND servicetype IS NOT NULL
