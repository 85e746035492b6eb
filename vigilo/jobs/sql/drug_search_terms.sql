SELECT DISTINCT term FROM (
  SELECT drugname_norm AS term FROM drug_slim WHERE COALESCE(regexp_replace(drugname, '^\s+|\s+$', '', 'g'), '') <> ''
  UNION ALL
  SELECT prod_ai_norm FROM drug_slim WHERE COALESCE(regexp_replace(drugname, '^\s+|\s+$', '', 'g'), '') <> ''
) WHERE term <> ''
