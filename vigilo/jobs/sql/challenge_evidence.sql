WITH records AS (
  SELECT primaryid, upper(trim(dechal, E' \t\n\r\f\x0b')) AS de, upper(trim(rechal, E' \t\n\r\f\x0b')) AS re,
    lower(regexp_replace(regexp_replace(regexp_replace(prod_ai, '^\s+|\s+$', '', 'g'), '[.,;:!\s]+$', ''), '\s+', ' ', 'g')) AS ingredient
  FROM cur_drug WHERE upper(trim(role_cod, E' \t\n\r\f\x0b')) IN ('PS', 'SS')
),
r AS (SELECT DISTINCT primaryid, pt_norm FROM reac_slim WHERE pt_norm <> '')
SELECT ingredient, pt_norm, COUNT(DISTINCT primaryid) AS n_cases,
  COUNT(DISTINCT primaryid) FILTER (de IN ('Y', 'N')) AS dechal_known, COUNT(DISTINCT primaryid) FILTER (de = 'Y') AS dechal_positive,
  COUNT(DISTINCT primaryid) FILTER (re IN ('Y', 'N')) AS rechal_known, COUNT(DISTINCT primaryid) FILTER (re = 'Y') AS rechal_positive,
  COUNT(DISTINCT primaryid) FILTER (de = 'Y' AND re = 'Y') AS both_positive
FROM records JOIN r USING (primaryid) WHERE COALESCE(ingredient, '') <> '' GROUP BY 1, 2
