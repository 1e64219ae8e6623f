-- A channel is premium when any of its services comes from the premium source.
SELECT channelid, bool_or(coalesce(lower(rtrim(source)) = 'hdvn', false)) AS is_premium
FROM channel_service
GROUP BY channelid
