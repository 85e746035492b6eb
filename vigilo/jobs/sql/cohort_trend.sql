SELECT year_q, COUNT(DISTINCT primaryid) AS n_cases FROM demo_slim
WHERE year_q <> '' AND primaryid IN (SELECT primaryid FROM velnoxa_ps) GROUP BY year_q
