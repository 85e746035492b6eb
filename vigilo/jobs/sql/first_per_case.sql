WITH fd AS (SELECT * FROM (SELECT primaryid, drug_seq, drugname, role_cod, prod_ai,
        ROW_NUMBER() OVER (PARTITION BY primaryid ORDER BY drug_seq ASC NULLS LAST, COALESCE(drugname, '') ASC,
                           COALESCE(role_cod, '') ASC, drugname ASC NULLS FIRST, role_cod ASC NULLS FIRST,
                           route ASC NULLS FIRST, dose_amt ASC NULLS FIRST, dose_unit ASC NULLS FIRST,
                           dose_form ASC NULLS FIRST, dose_freq ASC NULLS FIRST, prod_ai ASC NULLS FIRST) AS rn FROM drug_slim) WHERE rn = 1),
fr AS (SELECT primaryid, MIN(pt) AS top_reaction FROM reac_slim WHERE COALESCE(regexp_replace(pt, '^\s+|\s+$', '', 'g'), '') <> '' GROUP BY 1),
fi AS (SELECT primaryid, MIN(indi_pt) AS top_indication FROM indi_slim WHERE COALESCE(regexp_replace(indi_pt, '^\s+|\s+$', '', 'g'), '') <> '' GROUP BY 1)
SELECT c.primaryid, fd.drug_seq, fd.drugname, fd.role_cod, fd.prod_ai, fr.top_reaction, fi.top_indication
FROM (SELECT DISTINCT primaryid FROM demo_slim) c LEFT JOIN fd USING (primaryid) LEFT JOIN fr USING (primaryid) LEFT JOIN fi USING (primaryid)
