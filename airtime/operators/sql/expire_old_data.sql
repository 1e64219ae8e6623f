-- Rows before, dropped and after the retention rules, per table.
SELECT 'epg_record' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE status = '1' AND (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) < :as_of - 30) AS rows_dropped,
       count(*) - count(*) FILTER (WHERE status = '1' AND (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) < :as_of - 30) AS rows_after
FROM epg_record
UNION ALL
SELECT 'epg_export_data', count(*), count(*) FILTER (WHERE (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) < :as_of - 3),
       count(*) - count(*) FILTER (WHERE (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) < :as_of - 3)
FROM epg_export_data
UNION ALL
SELECT 'broadcast_history', count(*), count(*) FILTER (WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(start_date, '%d/%m/%Y')::DATE END) < :as_of - 1),
       count(*) - count(*) FILTER (WHERE (CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(start_date, '%d/%m/%Y')::DATE END) < :as_of - 1)
FROM broadcast_history
