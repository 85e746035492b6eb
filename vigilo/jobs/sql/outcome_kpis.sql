WITH c AS (SELECT primaryid FROM velnoxa_ps),
f AS (SELECT c.primaryid,
        MAX(CASE WHEN o.outc_cod = 'DE' THEN 1 ELSE 0 END) AS de,
        MAX(CASE WHEN o.outc_cod = 'HO' THEN 1 ELSE 0 END) AS ho,
        MAX(CASE WHEN o.outc_cod = 'LT' THEN 1 ELSE 0 END) AS lt,
        MAX(CASE WHEN o.primaryid IS NOT NULL THEN 1 ELSE 0 END) AS ser
      FROM c LEFT JOIN outc_slim o ON o.primaryid = c.primaryid GROUP BY c.primaryid)
SELECT COUNT(*) AS cases, CAST(COALESCE(SUM(de), 0) AS BIGINT) AS deaths, CAST(COALESCE(SUM(ho), 0) AS BIGINT) AS hospitalisations,
  CAST(COALESCE(SUM(lt), 0) AS BIGINT) AS life_threatening, CAST(COALESCE(SUM(ser), 0) AS BIGINT) AS serious,
  CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE SUM(de) * 100.0 / COUNT(*) END AS death_pct,
  CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE SUM(ser) * 100.0 / COUNT(*) END AS serious_pct
FROM f
