-- Satellite channels on each box type that numbers them, with names and logo.
WITH satellite AS (SELECT channelid, min(servicename) AS xml_name FROM channel_service WHERE satenabled = 'Y' GROUP BY channelid),
titles AS (
  SELECT channelid, max(title) FILTER (language = 'vi') AS vi, max(title) FILTER (language = 'en') AS en
  FROM (SELECT channelid, language, nullif(trim(regexp_replace(title, '\s+', ' ', 'g')), '') AS title FROM channel_lng) GROUP BY channelid
), logos AS (SELECT channelid, min(logourl) AS logourl FROM channel_service WHERE logourl <> '' GROUP BY channelid)
SELECT z.channelid, z.stbtype, z.zapnumber, s.xml_name,
       coalesce(t.vi, t.en, trim(regexp_replace(s.xml_name, '\s+', ' ', 'g'))) AS title_vi,
       coalesce(t.en, t.vi, trim(regexp_replace(s.xml_name, '\s+', ' ', 'g'))) AS title_en, l.logourl
FROM channel_zap z JOIN satellite s USING (channelid) LEFT JOIN titles t USING (channelid) LEFT JOIN logos l USING (channelid)
