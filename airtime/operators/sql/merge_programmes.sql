-- Programmes removed because a smaller id has the same code, and the rows that named them.
WITH coded AS (SELECT programid, lower(rtrim(program_code)) AS code FROM program WHERE rtrim(program_code) NOT IN ('', '0')),
removed AS (
  SELECT programid, first AS kept_programid
  FROM (SELECT *, min(programid) OVER (PARTITION BY code) AS first FROM coded) WHERE programid <> first
)
SELECT programid, kept_programid,
       (SELECT count(*) FROM broadcast b WHERE b.programid = r.programid) AS n_broadcast,
       (SELECT count(*) FROM epg_export_data e WHERE e.program_id = r.programid) AS n_export,
       (SELECT count(*) FROM broadcast_history h WHERE h.programid = r.programid) AS n_history,
       (SELECT count(*) FROM ott_rights_restrictions o WHERE o.program_id = r.programid) AS n_restrictions
FROM removed r
