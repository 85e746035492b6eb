WITH d AS (SELECT drugname AS name, COUNT(DISTINCT primaryid) AS n_cases FROM drug_slim
           WHERE COALESCE(regexp_replace(drugname, '^\s+|\s+$', '', 'g'), '') <> '' GROUP BY 1),
r AS (SELECT pt AS name, COUNT(DISTINCT primaryid) AS n_cases FROM reac_slim
      WHERE COALESCE(regexp_replace(pt, '^\s+|\s+$', '', 'g'), '') <> '' GROUP BY 1),
m AS (SELECT canonical_mfr AS name, COUNT(DISTINCT primaryid) AS n_cases FROM demo_slim WHERE canonical_mfr <> '' GROUP BY 1),
b AS (
  SELECT 'drugs' AS board, CAST(ROW_NUMBER() OVER (ORDER BY n_cases DESC, name ASC) AS INTEGER) AS rank, name, n_cases FROM d
  UNION ALL SELECT 'reactions', CAST(ROW_NUMBER() OVER (ORDER BY n_cases DESC, name ASC) AS INTEGER), name, n_cases FROM r
  UNION ALL SELECT 'manufacturers', CAST(ROW_NUMBER() OVER (ORDER BY n_cases DESC, name ASC) AS INTEGER), name, n_cases FROM m)
SELECT board, rank, name, n_cases FROM b
WHERE (board = 'drugs' AND rank <= 20) OR (board = 'reactions' AND rank <= 20) OR (board = 'manufacturers' AND rank <= 50)
