SELECT d.primaryid, d.drug_seq, d.drugname, t.start_dt, t.end_dt, t.dur, t.dur_cod FROM (SELECT DISTINCT * FROM cur_drug) d
JOIN cur_ther t ON d.primaryid = t.primaryid
 AND regexp_replace(d.drug_seq, '^\s+|\s+$', '', 'g') = regexp_replace(t.dsg_drug_seq, '^\s+|\s+$', '', 'g')
