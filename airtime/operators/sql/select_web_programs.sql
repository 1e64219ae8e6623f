-- Distinct programme ids airing on web channels from yesterday on, numbered from 70001.
WITH web AS (
  SELECT DISTINCT channelid FROM channel_service WHERE webenabled = 'Y' AND source IS NOT NULL
), ids AS (
  SELECT DISTINCT e.program_id FROM epg_export_data e
  WHERE e.changetypeex = 'C' AND e.channel_id IN (SELECT channelid FROM web)
    AND (CASE WHEN regexp_full_match(e.broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(e.broadcast_date, '%d/%m/%Y')::DATE END)
        >= :as_of - 1
)
SELECT program_id, (70000 + row_number() OVER (ORDER BY program_id))::BIGINT AS epgid FROM ids
