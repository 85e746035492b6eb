WITH c AS (SELECT DISTINCT primaryid FROM demo_slim),
f AS (SELECT c.primaryid,
        MAX(CASE WHEN o.outc_cod = 'DE' THEN 1 ELSE 0 END) AS de, MAX(CASE WHEN o.outc_cod = 'HO' THEN 1 ELSE 0 END) AS ho,
        MAX(CASE WHEN o.outc_cod = 'LT' THEN 1 ELSE 0 END) AS lt, MAX(CASE WHEN o.primaryid IS NOT NULL THEN 1 ELSE 0 END) AS ser
      FROM c LEFT JOIN outc_slim o ON o.primaryid = c.primaryid GROUP BY c.primaryid),
k AS (SELECT COUNT(*) AS cases, CAST(COALESCE(SUM(de), 0) AS BIGINT) AS deaths, CAST(COALESCE(SUM(ho), 0) AS BIGINT) AS hosp,
        CAST(COALESCE(SUM(lt), 0) AS BIGINT) AS lt, CAST(COALESCE(SUM(ser), 0) AS BIGINT) AS ser FROM f)
SELECT cases, deaths, hosp AS hospitalisations, lt AS life_threatening, ser AS serious,
  (SELECT COUNT(DISTINCT drugname) FROM drug_slim WHERE role_cod = 'PS' AND primaryid IN (SELECT primaryid FROM c)
     AND COALESCE(regexp_replace(drugname, '^\s+|\s+$', '', 'g'), '') <> '') AS unique_drugs,
  (SELECT COUNT(DISTINCT pt) FROM reac_slim WHERE primaryid IN (SELECT primaryid FROM c)
     AND COALESCE(regexp_replace(pt, '^\s+|\s+$', '', 'g'), '') <> '') AS unique_reactions,
  CASE WHEN cases = 0 THEN 0.0 ELSE deaths * 100.0 / cases END AS death_pct,
  CASE WHEN cases = 0 THEN 0.0 ELSE ser * 100.0 / cases END AS serious_pct,
  CASE WHEN cases = 0 THEN 0.0 ELSE hosp * 100.0 / cases END AS hosp_pct,
  CASE WHEN cases = 0 THEN 0.0 ELSE lt * 100.0 / cases END AS lt_pct
FROM k
