SELECT DISTINCT d.primaryid, d.drugname, r.pt FROM drug_slim d JOIN reac_slim r USING (primaryid)
WHERE d.role_cod = 'PS' AND COALESCE(regexp_replace(d.drugname, '^\s+|\s+$', '', 'g'), '') <> ''
  AND COALESCE(regexp_replace(r.pt, '^\s+|\s+$', '', 'g'), '') <> ''
