SELECT table_name, n_rows, n_distinct, n_rows - n_distinct AS surplus FROM (
SELECT 'demo' AS table_name, (SELECT COUNT(*) FROM demo) AS n_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM demo)) AS n_distinct
UNION ALL SELECT 'drug', (SELECT COUNT(*) FROM drug), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM drug))
UNION ALL SELECT 'reac', (SELECT COUNT(*) FROM reac), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM reac))
UNION ALL SELECT 'outc', (SELECT COUNT(*) FROM outc), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM outc))
UNION ALL SELECT 'rpsr', (SELECT COUNT(*) FROM rpsr), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rpsr))
UNION ALL SELECT 'ther', (SELECT COUNT(*) FROM ther), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ther))
UNION ALL SELECT 'indi', (SELECT COUNT(*) FROM indi), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM indi))
)
