-- How often, where and for how long each programme airs.
SELECT program_id, count(*) AS n_airings, count(DISTINCT channel_id) AS n_channels,
       min(stb_start_time) AS first_start, max(stb_start_time) AS last_start, sum(duration)::BIGINT AS total_seconds
FROM epg_export_data WHERE changetypeex IS DISTINCT FROM 'D'
GROUP BY program_id
