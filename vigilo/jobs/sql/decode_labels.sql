WITH codes AS (
  SELECT DISTINCT 'role' AS kind, upper(regexp_replace(role_cod, '^\s+|\s+$', '', 'g')) AS code FROM drug
  UNION SELECT DISTINCT 'outcome', upper(regexp_replace(outc_cod, '^\s+|\s+$', '', 'g')) FROM outc)
SELECT kind, code, CASE
  WHEN kind = 'role' AND code = 'PS' THEN 'Primary suspect' WHEN kind = 'role' AND code = 'SS' THEN 'Secondary suspect'
  WHEN kind = 'role' AND code = 'C' THEN 'Concomitant' WHEN kind = 'role' AND code = 'I' THEN 'Interacting'
  WHEN kind = 'outcome' AND code = 'DE' THEN 'Death' WHEN kind = 'outcome' AND code = 'LT' THEN 'Life-threatening'
  WHEN kind = 'outcome' AND code = 'HO' THEN 'Hospitalization' WHEN kind = 'outcome' AND code = 'DS' THEN 'Disability'
  WHEN kind = 'outcome' AND code = 'CA' THEN 'Congenital anomaly' WHEN kind = 'outcome' AND code = 'RI' THEN 'Required intervention'
  WHEN kind = 'outcome' AND code = 'OT' THEN 'Other' ELSE code END AS label
FROM codes WHERE COALESCE(code, '') <> ''
