-- Pending feed rows whose start date is over, by airing.
SELECT r.broadcast_id, count(*) AS n_rows, max(CASE WHEN regexp_full_match(r.start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(r.start_date, '%d/%m/%Y')::DATE END) AS start_date, min(r.date_created) AS first_received,
       r.broadcast_id IN (SELECT id FROM broadcast) AS imported
FROM epg_record r WHERE r.status = '0' AND CASE WHEN regexp_full_match(r.start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(r.start_date, '%d/%m/%Y')::DATE END < :as_of
GROUP BY r.broadcast_id
