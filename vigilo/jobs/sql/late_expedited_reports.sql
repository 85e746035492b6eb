WITH reports AS (
  SELECT DISTINCT primaryid,
    COALESCE(trim(regexp_replace(trim(regexp_replace(lower(mfr_sndr), '[^\p{L}\p{N}]+', ' ', 'g')),
      '(^| )((inc|incorporated|corp|corporation|company|co|ltd|limited|llc|plc|ag|gmbh|sa|nv|bv|oyj|kk)( |$))+$', '')), '') AS canonical_mfr,
    nullif(trim(mfr_dt, E' \t\n\r\f\x0b'), '') AS m, nullif(trim(fda_dt, E' \t\n\r\f\x0b'), '') AS f
  FROM demo WHERE upper(trim(rept_cod, E' \t\n\r\f\x0b')) = 'EXP'
),
timed AS (
  SELECT canonical_mfr, CASE WHEN regexp_full_match(m, '[0-9]{8}') AND regexp_full_match(f, '[0-9]{8}')
    THEN try_strptime(f, '%Y%m%d')::DATE - try_strptime(m, '%Y%m%d')::DATE END AS days
  FROM reports WHERE canonical_mfr <> ''
)
SELECT canonical_mfr, COUNT(*) AS reports, COUNT(*) FILTER (days >= 0) AS dated, COUNT(*) FILTER (days > 15) AS late,
  CASE WHEN COUNT(*) FILTER (days >= 0) > 0 THEN COUNT(*) FILTER (days > 15) * 100.0::DOUBLE / COUNT(*) FILTER (days >= 0) END AS late_pct,
  MAX(days) FILTER (days >= 0) AS max_days
FROM timed GROUP BY 1
