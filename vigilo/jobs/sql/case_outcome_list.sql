SELECT primaryid, array_to_string(list_sort(list(DISTINCT outc_cod)), ', ') AS outcomes
FROM outc_slim WHERE COALESCE(regexp_replace(outc_cod, '^\s+|\s+$', '', 'g'), '') <> '' GROUP BY primaryid
