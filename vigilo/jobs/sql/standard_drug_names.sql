WITH votes AS (
  SELECT drugname_norm, prod_ai_norm, COUNT(DISTINCT primaryid) AS n FROM drug_slim WHERE drugname_norm <> '' AND prod_ai_norm <> '' GROUP BY 1, 2
),
best AS (SELECT drugname_norm, prod_ai_norm FROM votes QUALIFY ROW_NUMBER() OVER (PARTITION BY drugname_norm ORDER BY n DESC, prod_ai_norm) = 1),
named AS (
  SELECT d.primaryid, d.drugname_norm, COALESCE(b.prod_ai_norm, d.drugname_norm) AS standard_name
  FROM drug_slim d LEFT JOIN best b USING (drugname_norm) WHERE d.drugname_norm <> ''
)
SELECT drugname_norm, standard_name, COUNT(DISTINCT primaryid) AS n_cases,
  (SELECT COUNT(DISTINCT primaryid) FROM named o WHERE o.standard_name = n.standard_name) AS standard_cases
FROM named n GROUP BY 1, 2
