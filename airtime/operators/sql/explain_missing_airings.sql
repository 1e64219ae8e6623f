-- Publishable airings that an output leaves out, with the first reason why.
WITH services AS (
  SELECT DISTINCT servicename, channelid FROM channel_service
  WHERE ottenabled = 'Y' AND NOT contains(lower(servicename), 'usp')
    AND source IS NOT NULL AND group_sendingott IS NOT NULL AND servicename IS NOT NULL AND servicetype IS NOT NULL
), coming AS (
  SELECT * FROM epg_export_data
  WHERE CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END >= :as_of - 1 AND CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END < :as_of + :days
), withheld AS (
  SELECT DISTINCT s.servicename FROM services s JOIN coming e ON e.channel_id = s.channelid
  WHERE regexp_full_match(coalesce(title_en, ''), '\s*') AND regexp_full_match(coalesce(title_vi, ''), '\s*')
), causes AS (
  SELECT broadcast_id, channel_id, unnest(['ott', 'stb', 'web']) AS target, unnest([
    CASE WHEN channel_id = 0 THEN 'no_channel' WHEN channel_id NOT IN (SELECT channelid FROM services) THEN 'no_service'
         WHEN channel_id NOT IN (SELECT channelid FROM services WHERE servicename NOT IN (SELECT servicename FROM withheld)) THEN 'withheld' END,
    CASE WHEN channel_id = 0 THEN 'no_channel'
         WHEN channel_id NOT IN (SELECT channelid FROM channel_service WHERE satenabled = 'Y') THEN 'no_service' END,
    CASE WHEN channel_id = 0 THEN 'no_channel'
         WHEN channel_id NOT IN (SELECT channelid FROM channel_service WHERE webenabled = 'Y' AND source IS NOT NULL) THEN 'no_service'
         WHEN channel_id NOT IN (SELECT m.channelid FROM web_channel_mapping m JOIN web_document d
                                 ON d.siteid = m.siteid AND d.epgid = m.channel_code WHERE m.web_enabled = 'Y') THEN 'no_page'
         WHEN program_id NOT IN (SELECT programid FROM program) THEN 'no_programme' END]) AS cause
  FROM coming WHERE changetypeex = 'C'
)
SELECT broadcast_id, target, channel_id, cause FROM causes WHERE cause IS NOT NULL
