SELECT age_group, COUNT(DISTINCT primaryid) AS n_cases FROM (
  SELECT primaryid, CASE WHEN age <= 17 THEN '0-17' WHEN age <= 35 THEN '18-35' WHEN age <= 50 THEN '36-50'
                         WHEN age <= 65 THEN '51-65' ELSE '66+' END AS age_group
  FROM demo_slim WHERE primaryid IN (SELECT primaryid FROM velnoxa_ps) AND age IS NOT NULL AND age >= 0
) GROUP BY age_group
