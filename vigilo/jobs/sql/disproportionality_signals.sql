WITH d AS (SELECT DISTINCT primaryid, drugname FROM drug_slim WHERE COALESCE(regexp_replace(drugname, '^\s+|\s+$', '', 'g'), '') <> ''),
r AS (SELECT DISTINCT primaryid, pt FROM reac_slim WHERE COALESCE(regexp_replace(pt, '^\s+|\s+$', '', 'g'), '') <> ''),
n AS (SELECT COUNT(*) AS N FROM (SELECT primaryid FROM d INTERSECT SELECT primaryid FROM r)),
dn AS (SELECT drugname, COUNT(*) AS nd FROM d WHERE primaryid IN (SELECT primaryid FROM r) GROUP BY 1),
rn AS (SELECT pt, COUNT(*) AS nr FROM r WHERE primaryid IN (SELECT primaryid FROM d) GROUP BY 1),
p AS (SELECT drugname, pt, COUNT(*) AS a FROM d JOIN r USING (primaryid) GROUP BY 1, 2 HAVING COUNT(*) >= 3),
t AS (SELECT p.drugname, p.pt, a, nd - a AS b, nr - a AS c, N - nd - nr + a AS d, N
      FROM p JOIN dn USING (drugname) JOIN rn USING (pt), n)
SELECT drugname, pt, CAST(a AS BIGINT) AS a, CAST(b AS BIGINT) AS b, CAST(c AS BIGINT) AS c, CAST(d AS BIGINT) AS d,
  CASE WHEN c = 0 THEN NULL ELSE (a * 1.0 / (a + b)) / (c * 1.0 / (c + d)) END AS prr,
  CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) = 0 THEN NULL
       ELSE N * power(abs(a * 1.0 * d - b * 1.0 * c) - N / 2.0, 2) / ((a + b) * 1.0 * (c + d) * (a + c) * (b + d)) END AS chi2,
  COALESCE(a >= 3 AND (CASE WHEN c = 0 THEN NULL ELSE (a * 1.0 / (a + b)) / (c * 1.0 / (c + d)) END) >= 2
     AND (CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) = 0 THEN NULL
          ELSE N * power(abs(a * 1.0 * d - b * 1.0 * c) - N / 2.0, 2) / ((a + b) * 1.0 * (c + d) * (a + c) * (b + d)) END) >= 4, false) AS signal
FROM t
