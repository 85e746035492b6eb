WITH own AS (
  SELECT primaryid,
    CASE WHEN COALESCE(regexp_replace(dose_amt, '^\s+|\s+$', '', 'g'), '') = '' THEN 'Not reported'
         ELSE regexp_replace(dose_amt, '^\s+|\s+$', '', 'g') END
    || CASE WHEN COALESCE(regexp_replace(dose_unit, '^\s+|\s+$', '', 'g'), '') = '' THEN ''
            ELSE ' ' || regexp_replace(dose_unit, '^\s+|\s+$', '', 'g') END AS dose
  FROM drug_slim WHERE drugname IN ('VELNOXA') AND role_cod = 'PS' AND primaryid IN (SELECT primaryid FROM velnoxa_ps))
SELECT dose, COUNT(DISTINCT primaryid) AS n_cases FROM own GROUP BY dose ORDER BY n_cases DESC, dose ASC LIMIT 20
