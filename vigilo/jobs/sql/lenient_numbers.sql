WITH v AS (
  SELECT DISTINCT 'age' AS "column", age AS value FROM demo WHERE age IS NOT NULL
  UNION SELECT DISTINCT 'caseversion', caseversion FROM demo WHERE caseversion IS NOT NULL
  UNION SELECT DISTINCT 'wt', wt FROM demo WHERE wt IS NOT NULL
  UNION SELECT DISTINCT 'dose_amt', dose_amt FROM drug WHERE dose_amt IS NOT NULL),
n AS (SELECT "column", value,
  CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
       THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS number FROM v)
SELECT "column", value, number, TRY_CAST(trunc(number) AS BIGINT) AS whole FROM n
