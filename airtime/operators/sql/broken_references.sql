-- Values in each referring column that name no row.
SELECT 'channel_lng' AS table_name, 'channelid' AS column_name, channelid::VARCHAR AS value, count(*) AS n_rows FROM channel_lng
WHERE channelid <> 0 AND channelid NOT IN (SELECT id FROM channel) GROUP BY channelid
UNION ALL
SELECT 'channel_service' AS table_name, 'channelid' AS column_name, channelid::VARCHAR AS value, count(*) AS n_rows FROM channel_service
WHERE channelid <> 0 AND channelid NOT IN (SELECT id FROM channel) GROUP BY channelid
UNION ALL
SELECT 'channel_zap' AS table_name, 'channelid' AS column_name, channelid::VARCHAR AS value, count(*) AS n_rows FROM channel_zap
WHERE channelid <> 0 AND channelid NOT IN (SELECT id FROM channel) GROUP BY channelid
UNION ALL
SELECT 'web_channel_mapping' AS table_name, 'channelid' AS column_name, channelid::VARCHAR AS value, count(*) AS n_rows FROM web_channel_mapping
WHERE channelid <> 0 AND channelid NOT IN (SELECT id FROM channel) GROUP BY channelid
UNION ALL
SELECT 'broadcast' AS table_name, 'channelid' AS column_name, channelid::VARCHAR AS value, count(*) AS n_rows FROM broadcast
WHERE channelid <> 0 AND channelid NOT IN (SELECT id FROM channel) GROUP BY channelid
UNION ALL
SELECT 'broadcast_history' AS table_name, 'channelid' AS column_name, channelid::VARCHAR AS value, count(*) AS n_rows FROM broadcast_history
WHERE channelid <> 0 AND channelid NOT IN (SELECT id FROM channel) GROUP BY channelid
UNION ALL
SELECT 'epg_export_data' AS table_name, 'channel_id' AS column_name, channel_id::VARCHAR AS value, count(*) AS n_rows FROM epg_export_data
WHERE channel_id <> 0 AND channel_id NOT IN (SELECT id FROM channel) GROUP BY channel_id
UNION ALL
SELECT 'ott_rights_restrictions' AS table_name, 'channel_id' AS column_name, channel_id::VARCHAR AS value, count(*) AS n_rows FROM ott_rights_restrictions
WHERE channel_id <> 0 AND channel_id NOT IN (SELECT id FROM channel) GROUP BY channel_id
UNION ALL
SELECT 'broadcast' AS table_name, 'programid' AS column_name, programid::VARCHAR AS value, count(*) AS n_rows FROM broadcast
WHERE programid <> 0 AND programid NOT IN (SELECT programid FROM program) GROUP BY programid
UNION ALL
SELECT 'broadcast_history' AS table_name, 'programid' AS column_name, programid::VARCHAR AS value, count(*) AS n_rows FROM broadcast_history
WHERE programid <> 0 AND programid NOT IN (SELECT programid FROM program) GROUP BY programid
UNION ALL
SELECT 'epg_export_data' AS table_name, 'program_id' AS column_name, program_id::VARCHAR AS value, count(*) AS n_rows FROM epg_export_data
WHERE program_id <> 0 AND program_id NOT IN (SELECT programid FROM program) GROUP BY program_id
UNION ALL
SELECT 'ott_rights_restrictions' AS table_name, 'program_id' AS column_name, program_id::VARCHAR AS value, count(*) AS n_rows FROM ott_rights_restrictions
WHERE program_id <> 0 AND program_id NOT IN (SELECT programid FROM program) GROUP BY program_id
UNION ALL
SELECT 'program' AS table_name, 'genreid' AS column_name, genreid::VARCHAR AS value, count(*) AS n_rows FROM program
WHERE lower(rtrim(genreid)) NOT IN (SELECT lower(rtrim(genreid)) FROM genre) GROUP BY genreid
UNION ALL
SELECT 'epg_export_data' AS table_name, 'genre_id' AS column_name, genre_id::VARCHAR AS value, count(*) AS n_rows FROM epg_export_data
WHERE lower(rtrim(genre_id)) NOT IN (SELECT lower(rtrim(genreid)) FROM genre) GROUP BY genre_id
UNION ALL
SELECT 'epg_export_data' AS table_name, 'broadcast_id' AS column_name, broadcast_id::VARCHAR AS value, count(*) AS n_rows FROM epg_export_data
WHERE broadcast_id NOT IN (SELECT id FROM broadcast) GROUP BY broadcast_id
UNION ALL
SELECT 'web_document', 'epgid', d.epgid, count(*) FROM web_document d
WHERE d.epgid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM web_channel_mapping m WHERE m.siteid = d.siteid AND m.channel_code = d.epgid) GROUP BY d.epgid
UNION ALL
SELECT 'web_channel_mapping', 'channel_code', m.channel_code, count(*) FROM web_channel_mapping m
WHERE m.channel_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM web_document d WHERE m.siteid = d.siteid AND m.channel_code = d.epgid) GROUP BY m.channel_code
