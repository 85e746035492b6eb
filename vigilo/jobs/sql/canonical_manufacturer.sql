SELECT mfr_sndr, COALESCE(trim(regexp_replace(trim(regexp_replace(lower(mfr_sndr), '[^\p{L}\p{N}]+', ' ', 'g')),
  '(^| )((inc|incorporated|corp|corporation|company|co|ltd|limited|llc|plc|ag|gmbh|sa|nv|bv|oyj|kk)( |$))+$', '')), '') AS canonical_mfr
FROM (SELECT DISTINCT mfr_sndr FROM demo)
