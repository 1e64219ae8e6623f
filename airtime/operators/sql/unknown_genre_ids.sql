-- Feed genre ids unknown to the genre table, with their volume.
SELECT lower(rtrim(genre_id)) AS genre_key, count(*) AS n_rows, count(*) FILTER (WHERE status = '0') AS n_pending,
       count(DISTINCT genre_id) AS n_spellings, min(broadcast_id) AS example_id
FROM epg_record
WHERE lower(rtrim(genre_id)) NOT IN (SELECT lower(rtrim(genreid)) FROM genre)
GROUP BY 1
