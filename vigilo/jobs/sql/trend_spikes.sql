WITH q AS (SELECT year_q, ROW_NUMBER() OVER (ORDER BY year_q) AS i FROM (SELECT DISTINCT year_q FROM demo_slim WHERE year_q <> '')),
n AS (
  SELECT drugname, pt, i, year_q, COUNT(DISTINCT primaryid) AS n
  FROM (SELECT primaryid, drugname FROM drug_slim WHERE COALESCE(trim(drugname), '') <> '')
  JOIN (SELECT primaryid, pt FROM reac_slim WHERE COALESCE(trim(pt), '') <> '') USING (primaryid)
  JOIN (SELECT DISTINCT primaryid, year_q FROM demo_slim) USING (primaryid) JOIN q USING (year_q) GROUP BY ALL
),
h AS (
  SELECT x.drugname, x.pt, x.year_q, x.n, COALESCE(SUM(y.n), 0)::BIGINT AS s, COALESCE(SUM(y.n * y.n), 0)::BIGINT AS s2
  FROM n x LEFT JOIN n y ON x.drugname = y.drugname AND x.pt = y.pt AND y.i BETWEEN x.i - 8 AND x.i - 1
  WHERE x.i > 8 AND x.n >= 3 GROUP BY ALL
)
SELECT drugname, pt, year_q, n AS n_cases, s / 8 AS mean, sqrt(8 * s2 - s * s) / 8 AS sd
FROM h WHERE 8 * n > s AND (8 * n - s) * (8 * n - s) > 9 * (8 * s2 - s * s)
