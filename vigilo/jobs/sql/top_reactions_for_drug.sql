SELECT pt, n_cases FROM (
  SELECT regexp_replace(pt, '^\s+|\s+$', '', 'g') AS pt, COUNT(DISTINCT primaryid) AS n_cases
  FROM reac_slim WHERE primaryid IN (SELECT primaryid FROM velnoxa_ps)
    AND COALESCE(regexp_replace(pt, '^\s+|\s+$', '', 'g'), '') <> ''
  GROUP BY 1
) ORDER BY n_cases DESC, pt ASC LIMIT 20
