SELECT drugname, n_cases FROM (
  SELECT regexp_replace(drugname, '^\s+|\s+$', '', 'g') AS drugname, COUNT(DISTINCT primaryid) AS n_cases
  FROM drug_slim WHERE primaryid IN (SELECT primaryid FROM velnoxa_ps) AND drugname NOT IN ('VELNOXA')
    AND COALESCE(regexp_replace(drugname, '^\s+|\s+$', '', 'g'), '') <> ''
  GROUP BY 1
) ORDER BY n_cases DESC, drugname ASC LIMIT 20
