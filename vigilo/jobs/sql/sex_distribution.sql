SELECT COALESCE(regexp_replace(sex, '^\s+|\s+$', '', 'g'), '') AS sex, COUNT(DISTINCT primaryid) AS n_cases
FROM demo_slim WHERE primaryid IN (SELECT primaryid FROM velnoxa_ps) GROUP BY 1
