-- Export rows without those broadcast more than three days ago.
SELECT * FROM epg_export_data
WHERE NOT coalesce((CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) < :as_of - 3, false)
