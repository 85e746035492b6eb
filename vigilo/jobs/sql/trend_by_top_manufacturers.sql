WITH rows AS (SELECT primaryid, year_q, canonical_mfr FROM demo_slim
              WHERE primaryid IN (SELECT primaryid FROM velnoxa_ps) AND canonical_mfr <> ''),
top AS (SELECT canonical_mfr FROM (SELECT canonical_mfr, COUNT(DISTINCT primaryid) AS n FROM rows GROUP BY 1)
        ORDER BY n DESC, canonical_mfr ASC LIMIT 3)
SELECT canonical_mfr, year_q, COUNT(DISTINCT primaryid) AS n_cases FROM rows
WHERE year_q <> '' AND canonical_mfr IN (SELECT canonical_mfr FROM top) GROUP BY 1, 2
