-- Each site's enabled channels mapped to website pages.
SELECT m.siteid, m.channelid, d.id AS page_id, m.servicetype
FROM web_channel_mapping m JOIN web_document d ON d.siteid = m.siteid AND d.epgid = m.channel_code
WHERE m.web_enabled = 'Y'
