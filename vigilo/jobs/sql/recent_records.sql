SELECT primaryid, year_q, drug_seq, role_cod, drugname, prod_ai, route, dose_amt, dose_unit, dose_form, dose_freq
FROM drug_slim WHERE role_cod = 'PS' AND primaryid IN (SELECT primaryid FROM velnoxa_ps)
ORDER BY year_q DESC, primaryid ASC, drug_seq ASC NULLS LAST, drugname ASC
LIMIT 100
