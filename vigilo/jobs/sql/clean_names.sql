WITH v AS (
  SELECT DISTINCT 'drugname' AS source, drugname AS value FROM drug WHERE drugname IS NOT NULL
  UNION SELECT DISTINCT 'prod_ai', prod_ai FROM drug WHERE prod_ai IS NOT NULL
  UNION SELECT DISTINCT 'pt', pt FROM reac WHERE pt IS NOT NULL
  UNION SELECT DISTINCT 'indi_pt', indi_pt FROM indi WHERE indi_pt IS NOT NULL)
SELECT source, value,
  regexp_replace(regexp_replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[.,;:!\s]+$', ''), '\s+', ' ', 'g') AS cleaned
FROM v
