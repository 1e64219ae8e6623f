-- Archived airings without those that started before yesterday.
SELECT * FROM broadcast_history
WHERE NOT coalesce((CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN try_strptime(start_date, '%d/%m/%Y')::DATE END) < :as_of - 1, false)
