WITH -- All pairs of cases of one day are compared.
days AS (
  SELECT DISTINCT primaryid, trim(event_dt, E' \t\n\r\f\x0b') AS event_dt, age,
    nullif(nullif(upper(trim(sex, E' \t\n\r\f\x0b')), ''), 'UNK') AS sex,
    nullif(nullif(upper(trim(occr_country, E' \t\n\r\f\x0b')), ''), 'UNK') AS country
  FROM demo_slim
  WHERE regexp_full_match(trim(event_dt, E' \t\n\r\f\x0b'), '[0-9]{8}') AND try_strptime(trim(event_dt, E' \t\n\r\f\x0b'), '%Y%m%d') IS NOT NULL
),
pairs AS (
  SELECT DISTINCT a.primaryid AS pa, b.primaryid AS pb, a.event_dt
  FROM days a JOIN days b ON a.event_dt = b.event_dt AND a.primaryid < b.primaryid
  WHERE COALESCE(a.sex = b.sex, true) AND COALESCE(a.country = b.country, true) AND COALESCE(a.age = b.age, true)
),
i AS (SELECT DISTINCT primaryid, prod_ai_norm AS v FROM drug_slim WHERE prod_ai_norm <> ''),
r AS (SELECT DISTINCT primaryid, pt_norm AS v FROM reac_slim WHERE pt_norm <> ''),
si AS (SELECT pa, pb, event_dt, COUNT(*) AS n FROM pairs JOIN i x ON x.primaryid = pa JOIN i y ON y.primaryid = pb AND x.v = y.v GROUP BY 1, 2, 3),
sr AS (SELECT pa, pb, event_dt, COUNT(*) AS n FROM pairs JOIN r x ON x.primaryid = pa JOIN r y ON y.primaryid = pb AND x.v = y.v GROUP BY 1, 2, 3)
SELECT pa AS primaryid_a, pb AS primaryid_b, event_dt, si.n AS shared_ingredients, sr.n AS shared_reactions
FROM si JOIN sr USING (pa, pb, event_dt)
