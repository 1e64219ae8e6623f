SELECT * FROM debug_log
WHERE created IS NULL OR created > (:as_of - INTERVAL 30 DAY)::TIMESTAMP
