WITH ranked AS (
  SELECT caseid, primaryid, MAX((version, quarter, primaryid)) AS r FROM demo_v WHERE caseid IS NOT NULL GROUP BY 1, 2
),
v AS (SELECT caseid, primaryid, LAG(primaryid) OVER (PARTITION BY caseid ORDER BY r) AS previous FROM ranked),
held AS (
  SELECT primaryid, 'd' AS kind, lower(regexp_replace(regexp_replace(regexp_replace(drugname, '^\s+|\s+$', '', 'g'), '[.,;:!\s]+$', ''), '\s+', ' ', 'g')) AS value FROM drug
  UNION SELECT primaryid, 'r', lower(regexp_replace(regexp_replace(regexp_replace(pt, '^\s+|\s+$', '', 'g'), '[.,;:!\s]+$', ''), '\s+', ' ', 'g')) FROM reac
  UNION SELECT primaryid, 'o', upper(trim(outc_cod, E' \t\n\r\f\x0b')) FROM outc
),
named AS (SELECT * FROM held WHERE COALESCE(value, '') <> ''),
moved AS (
  SELECT v.caseid, v.primaryid, n.kind, 'added' AS how, n.value FROM v JOIN named n USING (primaryid)
  WHERE previous IS NOT NULL AND NOT EXISTS (SELECT 1 FROM named o WHERE o.primaryid = previous AND o.kind = n.kind AND o.value = n.value)
  UNION ALL
  SELECT v.caseid, v.primaryid, o.kind, 'removed', o.value FROM v JOIN named o ON o.primaryid = previous
  WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.primaryid = v.primaryid AND o.kind = n.kind AND o.value = n.value)
)
SELECT v.caseid, v.primaryid, previous AS previous_primaryid,
  COALESCE(list(value ORDER BY value) FILTER (kind = 'd' AND how = 'added'), []) AS drugs_added,
  COALESCE(list(value ORDER BY value) FILTER (kind = 'd' AND how = 'removed'), []) AS drugs_removed,
  COALESCE(list(value ORDER BY value) FILTER (kind = 'r' AND how = 'added'), []) AS reactions_added,
  COALESCE(list(value ORDER BY value) FILTER (kind = 'r' AND how = 'removed'), []) AS reactions_removed,
  COALESCE(list(value ORDER BY value) FILTER (kind = 'o' AND how = 'added'), []) AS outcomes_added,
  COALESCE(list(value ORDER BY value) FILTER (kind = 'o' AND how = 'removed'), []) AS outcomes_removed
FROM v LEFT JOIN moved m ON m.caseid = v.caseid AND m.primaryid = v.primaryid WHERE previous IS NOT NULL GROUP BY 1, 2, 3
