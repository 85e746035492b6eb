WITH c AS (
  SELECT outc_cod, COUNT(DISTINCT primaryid) AS n_cases FROM outc_slim
  WHERE primaryid IN (SELECT primaryid FROM velnoxa_ps)
    AND COALESCE(regexp_replace(outc_cod, '^\s+|\s+$', '', 'g'), '') <> ''
    AND lower(regexp_replace(outc_cod, '^\s+|\s+$', '', 'g')) NOT IN ('none', 'undefined', 'nan', 'null')
  GROUP BY outc_cod)
SELECT outc_cod, n_cases, n_cases * 100.0 / SUM(n_cases) OVER () AS share_pct FROM c
