WITH fd AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY primaryid ORDER BY
        drug_seq ASC NULLS LAST, COALESCE(drugname, '') ASC, COALESCE(role_cod, '') ASC, drugname ASC NULLS FIRST,
        role_cod ASC NULLS FIRST, route ASC NULLS FIRST, dose_amt ASC NULLS FIRST,
        dose_unit ASC NULLS FIRST, dose_form ASC NULLS FIRST, dose_freq ASC NULLS FIRST,
        prod_ai ASC NULLS FIRST) AS rn
      FROM drug_slim WHERE role_cod = 'PS' AND primaryid IN (SELECT primaryid FROM velnoxa_ps)) WHERE rn = 1),
fr AS (SELECT primaryid, MIN(pt) AS top_reaction FROM reac_slim WHERE COALESCE(regexp_replace(pt, '^\s+|\s+$', '', 'g'), '') <> '' GROUP BY 1),
fi AS (SELECT primaryid, MIN(indi_pt) AS top_indication FROM indi_slim WHERE COALESCE(regexp_replace(indi_pt, '^\s+|\s+$', '', 'g'), '') <> '' GROUP BY 1),
fo AS (SELECT primaryid, array_to_string(list_sort(list(DISTINCT outc_cod)), ', ') AS outcomes FROM outc_slim
       WHERE COALESCE(regexp_replace(outc_cod, '^\s+|\s+$', '', 'g'), '') <> '' GROUP BY primaryid)
SELECT fd.primaryid, COALESCE(d.event_dt, '') AS event_dt, COALESCE(fd.drugname, '') AS drug_name,
  COALESCE(d.occr_country, '') AS country, COALESCE(fd.role_cod, '') AS role, COALESCE(fd.route, '') AS route,
  regexp_replace(COALESCE(fd.dose_amt, '') || ' ' || COALESCE(fd.dose_unit, ''), '^\s+|\s+$', '', 'g') AS dose,
  COALESCE(fd.dose_form, '') AS dose_form, COALESCE(fd.dose_freq, '') AS dose_freq,
  COALESCE(d.mfr_sndr, '') AS manufacturer, COALESCE(d.canonical_mfr, '') AS canonical_mfr,
  COALESCE(fd.prod_ai, '') AS active_ingredient, COALESCE(fr.top_reaction, '') AS top_reaction,
  COALESCE(fo.outcomes, '') AS outcomes, COALESCE(fi.top_indication, '') AS top_indication, COALESCE(d.lit_ref, '') AS lit_ref
FROM fd LEFT JOIN demo_slim d USING (primaryid) LEFT JOIN fr USING (primaryid) LEFT JOIN fo USING (primaryid)
LEFT JOIN fi USING (primaryid)
