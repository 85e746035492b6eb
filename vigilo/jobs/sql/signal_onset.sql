WITH -- The disproportionality screen, computed anew over the cases filed up to each quarter.
filed AS (SELECT primaryid, MIN(year_q) AS yq FROM demo_slim WHERE year_q <> '' GROUP BY 1),
d AS (SELECT DISTINCT primaryid, drugname FROM drug_slim WHERE COALESCE(regexp_replace(drugname, '^\s+|\s+$', '', 'g'), '') <> ''),
r AS (SELECT DISTINCT primaryid, pt FROM reac_slim WHERE COALESCE(regexp_replace(pt, '^\s+|\s+$', '', 'g'), '') <> ''),
n AS (SELECT primaryid, yq FROM filed WHERE primaryid IN (SELECT primaryid FROM d) AND primaryid IN (SELECT primaryid FROM r)),
q AS (SELECT DISTINCT year_q AS q FROM demo_slim WHERE year_q <> ''),
upto AS (SELECT q, primaryid FROM q JOIN n ON yq <= q),
total AS (SELECT q, COUNT(*) AS N FROM upto GROUP BY 1),
dn AS (SELECT q, drugname, COUNT(*) AS nd FROM upto JOIN d USING (primaryid) GROUP BY 1, 2),
rn AS (SELECT q, pt, COUNT(*) AS nr FROM upto JOIN r USING (primaryid) GROUP BY 1, 2),
p AS (SELECT q, drugname, pt, COUNT(*) AS a FROM upto JOIN d USING (primaryid) JOIN r USING (primaryid) GROUP BY 1, 2, 3 HAVING COUNT(*) >= 3),
t AS (SELECT q, drugname, pt, a, nd - a AS b, nr - a AS c, N - nd - nr + a AS d, N
      FROM p JOIN dn USING (q, drugname) JOIN rn USING (q, pt) JOIN total USING (q)),
m AS (SELECT *, CASE WHEN c = 0 THEN NULL ELSE (a * 1.0 / (a + b)) / (c * 1.0 / (c + d)) END AS prr,
        CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) = 0 THEN NULL
             ELSE N * power(abs(a * 1.0 * d - b * 1.0 * c) - N / 2.0, 2) / ((a + b) * 1.0 * (c + d) * (a + c) * (b + d)) END AS chi2
      FROM t),
s AS (SELECT *, COALESCE(prr >= 2 AND chi2 >= 4, false) AS is_signal FROM m),
f AS (SELECT drugname, pt, MIN(q) AS first_quarter FROM s WHERE is_signal GROUP BY 1, 2)
SELECT drugname, pt, first_quarter, CAST(s.a AS BIGINT) AS a, s.prr, s.chi2,
  COALESCE((SELECT l.is_signal FROM s l WHERE l.drugname = f.drugname AND l.pt = f.pt AND l.q = (SELECT MAX(q) FROM q)), false) AS still_signal
FROM f JOIN s USING (drugname, pt) WHERE s.q = first_quarter
