WITH ids AS (SELECT DISTINCT primaryid FROM demo),
rows AS (
  SELECT 'demo' AS table_name, primaryid, quarter, true AS known FROM demo
  UNION ALL SELECT 'drug', primaryid, quarter, primaryid IN (SELECT primaryid FROM ids) FROM drug
  UNION ALL SELECT 'reac', primaryid, quarter, primaryid IN (SELECT primaryid FROM ids) FROM reac
  UNION ALL SELECT 'outc', primaryid, quarter, primaryid IN (SELECT primaryid FROM ids) FROM outc
  UNION ALL SELECT 'rpsr', primaryid, quarter, primaryid IN (SELECT primaryid FROM ids) FROM rpsr
  UNION ALL SELECT 'ther', primaryid, quarter, primaryid IN (SELECT primaryid FROM ids) FROM ther
  UNION ALL SELECT 'indi', primaryid, quarter, primaryid IN (SELECT primaryid FROM ids) FROM indi
),
r AS (SELECT table_name,
  CASE WHEN COALESCE(regexp_replace(primaryid, '^\s+|\s+$', '', 'g'), '') = '' THEN 'blank_primaryid'
       WHEN NOT COALESCE(regexp_full_match(upper(regexp_replace(quarter, '\s', '', 'g')), '[0-9]{4}Q[1-4]'), false) THEN 'bad_quarter'
       WHEN NOT COALESCE(known, false) THEN 'orphan' END AS reason FROM rows)
SELECT table_name, reason, COUNT(*) AS n_rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
