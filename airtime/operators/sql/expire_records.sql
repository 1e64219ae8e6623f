-- Feed rows without processed rows older than thirty days.
SELECT * FROM epg_record
WHERE NOT coalesce(status = '1' AND (CASE WHEN regexp_full_match(broadcast_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                                          THEN try_strptime(broadcast_date, '%d/%m/%Y')::DATE END) < :as_of - 30, false)
