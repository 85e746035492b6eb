WITH days AS (
  SELECT primaryid, MIN(try_strptime(trim(event_dt, E' \t\n\r\f\x0b'), '%Y%m%d')::DATE) AS event
  FROM cur_demo WHERE regexp_full_match(trim(event_dt, E' \t\n\r\f\x0b'), '[0-9]{8}') GROUP BY 1
),
named AS (
  SELECT primaryid, trim(drug_seq, E' \t\n\r\f\x0b') AS seq,
    regexp_replace(regexp_replace(regexp_replace(drugname, '^\s+|\s+$', '', 'g'), '[.,;:!\s]+$', ''), '\s+', ' ', 'g') AS drugname
  FROM cur_drug WHERE upper(trim(role_cod, E' \t\n\r\f\x0b')) = 'PS'
),
begun AS (
  SELECT n.primaryid, drugname, MIN(try_strptime(trim(start_dt, E' \t\n\r\f\x0b'), '%Y%m%d')::DATE) AS start
  FROM named n JOIN cur_ther t ON t.primaryid = n.primaryid AND trim(t.dsg_drug_seq, E' \t\n\r\f\x0b') = n.seq
  WHERE COALESCE(trim(drugname), '') <> '' AND regexp_full_match(trim(start_dt, E' \t\n\r\f\x0b'), '[0-9]{8}')
  GROUP BY 1, 2
),
onset AS (
  SELECT drugname, pt, event - start AS days
  FROM begun JOIN days USING (primaryid) JOIN (SELECT DISTINCT primaryid, pt FROM reac_slim WHERE COALESCE(trim(pt), '') <> '') USING (primaryid)
  WHERE event >= start
)
SELECT drugname, pt, COUNT(*) AS n_cases, quantile_cont(days, 0.25) AS q1, quantile_cont(days, 0.5) AS median, quantile_cont(days, 0.75) AS q3
FROM onset GROUP BY 1, 2
