SELECT
  (SELECT COUNT(DISTINCT primaryid) FROM demo_slim) AS n_cases,
  COALESCE((SELECT MIN(year_q) FROM demo_slim WHERE year_q <> ''), '-') AS first_quarter,
  COALESCE((SELECT MAX(year_q) FROM demo_slim WHERE year_q <> ''), '-') AS last_quarter,
  COALESCE((SELECT list_sort(list(DISTINCT year_q)) FROM demo_slim WHERE year_q <> ''), []) AS quarters
