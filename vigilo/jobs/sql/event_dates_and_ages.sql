WITH d AS (SELECT primaryid, regexp_replace(event_dt, '^\s+|\s+$', '', 'g') AS t,
             CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
                  THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS a,
             upper(regexp_replace(age_cod, '^\s+|\s+$', '', 'g')) AS u
           FROM cur_demo),
p AS (SELECT primaryid, a, u,
        CASE WHEN regexp_full_match(t, '[0-9]{8}') THEN TRY_CAST(try_strptime(t, '%Y%m%d') AS DATE) END AS dday,
        CASE WHEN regexp_full_match(t, '[0-9]{6}') THEN TRY_CAST(try_strptime(t || '01', '%Y%m%d') AS DATE) END AS dmon,
        CASE WHEN regexp_full_match(t, '[0-9]{4}') THEN TRY_CAST(try_strptime(t || '0101', '%Y%m%d') AS DATE) END AS dyear
      FROM d)
SELECT primaryid, COALESCE(dday, dmon, dyear) AS event_from,
  COALESCE(dday, CAST(last_day(dmon) AS DATE), CAST(dyear + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE)) AS event_to,
  a * CASE u WHEN 'YR' THEN 1.0 WHEN 'DEC' THEN 10.0 WHEN 'MON' THEN 1.0 / 12.0 WHEN 'WK' THEN 7.0 / 365.25
             WHEN 'DY' THEN 1.0 / 365.25 WHEN 'HR' THEN 1.0 / 8766.0 END AS age_years
FROM p
