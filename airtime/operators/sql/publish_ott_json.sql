-- One row per JSON file written: service, partner, new trace id, from-date, days and airings in it.
:part(ott_files)
SELECT n.servicename, n.partner, n.traceid, :as_of - 1 AS from_date, n.days::INT AS days,
       (SELECT count(*) FROM window_rows w WHERE w.servicename = n.servicename AND w.days = n.days) AS n_airings
FROM numbered n
