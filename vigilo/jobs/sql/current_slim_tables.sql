-- Current case versions and slim tables, restated with window functions for DuckDB.
WITH
demo_v AS (
  SELECT *,
    COALESCE(TRY_CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(caseversion, '^\s+|\s+$', '', 'g'),
                                                        '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
                                THEN TRY_CAST(regexp_replace(caseversion, '^\s+|\s+$', '', 'g') AS DOUBLE) END)
                      AS BIGINT), 0) AS version
  FROM demo
),
demo_ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY COALESCE(caseid, '~row~' || primaryid || '~' || quarter)
                               ORDER BY version DESC, quarter DESC, primaryid DESC,
                                 caseversion DESC NULLS LAST, i_f_code DESC NULLS LAST, event_dt DESC NULLS LAST,
                                 mfr_dt DESC NULLS LAST, init_fda_dt DESC NULLS LAST, fda_dt DESC NULLS LAST,
                                 rept_cod DESC NULLS LAST, auth_num DESC NULLS LAST, mfr_num DESC NULLS LAST,
                                 mfr_sndr DESC NULLS LAST, lit_ref DESC NULLS LAST, age DESC NULLS LAST,
                                 age_cod DESC NULLS LAST, age_grp DESC NULLS LAST, sex DESC NULLS LAST,
                                 e_sub DESC NULLS LAST, wt DESC NULLS LAST, wt_cod DESC NULLS LAST,
                                 rept_dt DESC NULLS LAST, to_mfr DESC NULLS LAST, occp_cod DESC NULLS LAST,
                                 reporter_country DESC NULLS LAST, occr_country DESC NULLS LAST) AS rn
  FROM demo_v
),
cur_demo AS (SELECT DISTINCT * EXCLUDE (rn) FROM demo_ranked WHERE rn = 1),
cur_ids AS (SELECT DISTINCT primaryid FROM cur_demo),
cur_drug AS (SELECT * FROM drug WHERE primaryid IN (SELECT primaryid FROM cur_ids)),
cur_reac AS (SELECT * FROM reac WHERE primaryid IN (SELECT primaryid FROM cur_ids)),
cur_outc AS (SELECT * FROM outc WHERE primaryid IN (SELECT primaryid FROM cur_ids)),
cur_rpsr AS (SELECT * FROM rpsr WHERE primaryid IN (SELECT primaryid FROM cur_ids)),
cur_ther AS (SELECT DISTINCT * FROM ther WHERE primaryid IN (SELECT primaryid FROM cur_ids)),
cur_indi AS (SELECT DISTINCT * FROM indi WHERE primaryid IN (SELECT primaryid FROM cur_ids)),
demo_slim AS (
  SELECT DISTINCT primaryid,
    CASE WHEN regexp_full_match(upper(regexp_replace(quarter, '\s', '', 'g')), '[0-9]{4}Q[1-4]')
         THEN upper(regexp_replace(quarter, '\s', '', 'g')) ELSE '' END AS year_q,
    event_dt, sex,
    CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS age,
    occr_country, mfr_sndr, lit_ref,
    COALESCE(trim(regexp_replace(trim(regexp_replace(lower(mfr_sndr), '[^\p{L}\p{N}]+', ' ', 'g')),
      '(^| )((inc|incorporated|corp|corporation|company|co|ltd|limited|llc|plc|ag|gmbh|sa|nv|bv|oyj|kk)( |$))+$', '')), '')
      AS canonical_mfr
  FROM cur_demo
),
drug_clean AS (
  SELECT primaryid,
    CASE WHEN regexp_full_match(upper(regexp_replace(quarter, '\s', '', 'g')), '[0-9]{4}Q[1-4]')
         THEN upper(regexp_replace(quarter, '\s', '', 'g')) ELSE '' END AS year_q,
    upper(regexp_replace(role_cod, '^\s+|\s+$', '', 'g')) AS role_cod,
    regexp_replace(regexp_replace(regexp_replace(drugname, '^\s+|\s+$', '', 'g'), '[.,;:!\s]+$', ''), '\s+', ' ', 'g') AS drugname,
    regexp_replace(regexp_replace(regexp_replace(prod_ai, '^\s+|\s+$', '', 'g'), '[.,;:!\s]+$', ''), '\s+', ' ', 'g') AS prod_ai,
    route, dose_amt, dose_unit, dose_form, dose_freq,
    CASE WHEN regexp_full_match(regexp_replace(drug_seq, '^\s+|\s+$', '', 'g'), '[0-9]+')
         THEN TRY_CAST(regexp_replace(drug_seq, '^\s+|\s+$', '', 'g') AS BIGINT) END AS seq
  FROM cur_drug
),
drug_slim AS (
  SELECT primaryid, year_q, role_cod, drugname, COALESCE(lower(drugname), '') AS drugname_norm,
    prod_ai, COALESCE(lower(prod_ai), '') AS prod_ai_norm, route, dose_amt, dose_unit, dose_form, dose_freq,
    '' AS mfr_sndr, '' AS canonical_mfr, MIN(seq) AS drug_seq
  FROM drug_clean
  GROUP BY ALL
),
reac_slim AS (
  SELECT DISTINCT primaryid,
    CASE WHEN regexp_full_match(upper(regexp_replace(quarter, '\s', '', 'g')), '[0-9]{4}Q[1-4]')
         THEN upper(regexp_replace(quarter, '\s', '', 'g')) ELSE '' END AS year_q,
    regexp_replace(regexp_replace(regexp_replace(pt, '^\s+|\s+$', '', 'g'), '[.,;:!\s]+$', ''), '\s+', ' ', 'g') AS pt,
    COALESCE(lower(regexp_replace(regexp_replace(regexp_replace(pt, '^\s+|\s+$', '', 'g'), '[.,;:!\s]+$', ''), '\s+', ' ', 'g')), '') AS pt_norm
  FROM cur_reac
),
outc_slim AS (
  SELECT DISTINCT primaryid,
    CASE WHEN regexp_full_match(upper(regexp_replace(quarter, '\s', '', 'g')), '[0-9]{4}Q[1-4]')
         THEN upper(regexp_replace(quarter, '\s', '', 'g')) ELSE '' END AS year_q,
    upper(regexp_replace(outc_cod, '^\s+|\s+$', '', 'g')) AS outc_cod
  FROM cur_outc
),
rpsr_slim AS (
  SELECT DISTINCT primaryid,
    CASE WHEN regexp_full_match(upper(regexp_replace(quarter, '\s', '', 'g')), '[0-9]{4}Q[1-4]')
         THEN upper(regexp_replace(quarter, '\s', '', 'g')) ELSE '' END AS year_q,
    upper(regexp_replace(rpsr_cod, '^\s+|\s+$', '', 'g')) AS rpsr_cod
  FROM cur_rpsr
),
indi_slim AS (
  SELECT DISTINCT primaryid,
    CASE WHEN regexp_full_match(upper(regexp_replace(quarter, '\s', '', 'g')), '[0-9]{4}Q[1-4]')
         THEN upper(regexp_replace(quarter, '\s', '', 'g')) ELSE '' END AS year_q,
    regexp_replace(regexp_replace(regexp_replace(indi_pt, '^\s+|\s+$', '', 'g'), '[.,;:!\s]+$', ''), '\s+', ' ', 'g') AS indi_pt,
    COALESCE(lower(regexp_replace(regexp_replace(regexp_replace(indi_pt, '^\s+|\s+$', '', 'g'), '[.,;:!\s]+$', ''), '\s+', ' ', 'g')), '') AS indi_pt_norm
  FROM cur_indi
),
velnoxa_ps AS (
  SELECT DISTINCT primaryid FROM drug_slim WHERE drugname IN ('VELNOXA') AND role_cod = 'PS'
)
