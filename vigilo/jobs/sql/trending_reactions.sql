WITH f AS (SELECT pt, year_q, COUNT(DISTINCT primaryid) AS n FROM reac_slim
           WHERE COALESCE(regexp_replace(pt, '^\s+|\s+$', '', 'g'), '') <> '' AND year_q <> '' GROUP BY 1, 2),
q AS (SELECT year_q, ROW_NUMBER() OVER (ORDER BY year_q DESC) AS pos FROM (SELECT DISTINCT year_q FROM f)),
m AS (SELECT pt,
        CAST(SUM(CASE WHEN pos = 1 THEN n ELSE 0 END) - SUM(CASE WHEN pos = 2 THEN n ELSE 0 END) AS BIGINT) AS delta
      FROM f JOIN q USING (year_q) WHERE pos <= 2 AND (SELECT COUNT(*) FROM q) >= 2 GROUP BY pt)
SELECT pt, delta FROM m ORDER BY delta DESC, pt ASC LIMIT 10
