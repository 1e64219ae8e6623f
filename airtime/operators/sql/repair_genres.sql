-- Genre ids unknown to the genre table become the unclassified genre.
SELECT r.broadcast_id, r.genre_id AS genre_id_in,
       CASE WHEN EXISTS (SELECT 1 FROM genre g WHERE lower(rtrim(g.genreid)) = lower(rtrim(r.genre_id)))
            THEN r.genre_id ELSE '0x0_0x0_0' END AS genre_id
FROM epg_record r
