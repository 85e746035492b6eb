WITH -- Counts of every pair of ingredients and every reaction, without leaving any out before the end.
r AS (SELECT DISTINCT primaryid, pt FROM reac_slim WHERE COALESCE(regexp_replace(pt, '^\s+|\s+$', '', 'g'), '') <> ''
             AND primaryid IN (SELECT primaryid FROM drug_slim WHERE prod_ai_norm <> '')),
d AS (SELECT DISTINCT primaryid, prod_ai_norm AS ai FROM drug_slim WHERE prod_ai_norm <> '' AND primaryid IN (SELECT primaryid FROM r)),
one AS (SELECT ai, COUNT(*) AS n FROM d GROUP BY 1),
one_pt AS (SELECT ai, pt, COUNT(*) AS n FROM d JOIN r USING (primaryid) GROUP BY 1, 2),
two AS (SELECT x.primaryid, x.ai AS a, y.ai AS b FROM d x JOIN d y ON x.primaryid = y.primaryid AND x.ai < y.ai),
two_n AS (SELECT a, b, COUNT(*) AS n_both FROM two GROUP BY 1, 2),
three AS (SELECT a, b, pt, COUNT(*) AS n_cases FROM two JOIN r USING (primaryid) GROUP BY 1, 2, 3 HAVING COUNT(*) >= 3),
t AS (SELECT three.a, three.b, three.pt, n_both, n_cases, n_cases * 1.0::DOUBLE / n_both AS rate_both,
        CASE WHEN oa.n > n_both THEN (pa.n - n_cases) * 1.0::DOUBLE / (oa.n - n_both) END AS rate_a,
        CASE WHEN ob.n > n_both THEN (pb.n - n_cases) * 1.0::DOUBLE / (ob.n - n_both) END AS rate_b
      FROM three JOIN two_n USING (a, b) JOIN one oa ON oa.ai = three.a JOIN one ob ON ob.ai = three.b
      JOIN one_pt pa ON pa.ai = three.a AND pa.pt = three.pt JOIN one_pt pb ON pb.ai = three.b AND pb.pt = three.pt)
SELECT a AS ingredient_a, b AS ingredient_b, pt, n_both, n_cases, rate_both, rate_a, rate_b,
  rate_both > COALESCE(rate_a, 0) AND rate_both > COALESCE(rate_b, 0) AS interaction
FROM t
