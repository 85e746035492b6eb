SELECT ingredient, n_cases FROM (
  SELECT regexp_replace(prod_ai, '^\s+|\s+$', '', 'g') AS ingredient, COUNT(DISTINCT primaryid) AS n_cases
  FROM drug_slim WHERE drugname IN ('VELNOXA') AND role_cod = 'PS' AND primaryid IN (SELECT primaryid FROM velnoxa_ps)
    AND COALESCE(regexp_replace(prod_ai, '^\s+|\s+$', '', 'g'), '') <> ''
  GROUP BY 1
) ORDER BY n_cases DESC, ingredient ASC LIMIT 20
