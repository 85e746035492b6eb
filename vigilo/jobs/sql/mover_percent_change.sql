WITH f AS (SELECT drugname, year_q, COUNT(DISTINCT primaryid) AS n FROM drug_slim
           WHERE COALESCE(regexp_replace(drugname, '^\s+|\s+$', '', 'g'), '') <> '' AND year_q <> '' GROUP BY 1, 2),
q AS (SELECT year_q, ROW_NUMBER() OVER (ORDER BY year_q DESC) AS pos FROM (SELECT DISTINCT year_q FROM f)),
m AS (SELECT drugname,
        CAST(SUM(CASE WHEN pos = 2 THEN n ELSE 0 END) AS BIGINT) AS n_prev,
        CAST(SUM(CASE WHEN pos = 1 THEN n ELSE 0 END) AS BIGINT) AS n_last
      FROM f JOIN q USING (year_q) WHERE pos <= 2 AND (SELECT COUNT(*) FROM q) >= 2 GROUP BY drugname)
SELECT drugname, n_prev, n_last, n_last - n_prev AS delta,
  CASE WHEN n_prev = 0 THEN NULL ELSE (n_last - n_prev) * 100.0 / n_prev END AS pct_change
FROM m ORDER BY delta DESC, drugname ASC LIMIT 10
