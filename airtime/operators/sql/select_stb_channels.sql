-- Satellite channels and their file name, the smallest service name.
SELECT channelid, min(servicename) AS xml_name
FROM channel_service WHERE satenabled = 'Y'
GROUP BY channelid
