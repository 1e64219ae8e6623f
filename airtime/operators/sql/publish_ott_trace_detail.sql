-- The airings in each JSON file that this delivery writes.
:part(ott_files)
SELECT n.traceid, n.servicename AS channel_name, n.partner, w.broadcast_id
FROM numbered n JOIN window_rows w ON w.servicename = n.servicename AND w.days = n.days
