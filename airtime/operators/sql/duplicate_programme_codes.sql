-- Catalogue codes equal apart from case and trailing spaces that carry several programme ids.
SELECT lower(rtrim(program_code)) AS code_key, count(*) AS n_ids,
       list_sort(list(DISTINCT programid)) AS programids, list_sort(list(DISTINCT program_code)) AS spellings
FROM program
GROUP BY 1
HAVING count(*) > 1
