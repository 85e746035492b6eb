SELECT d.primaryid, d.drug_seq, d.drugname, i.indi_pt FROM (SELECT DISTINCT * FROM cur_drug) d JOIN cur_indi i
  ON d.primaryid = i.primaryid
 AND regexp_replace(d.drug_seq, '^\s+|\s+$', '', 'g') = regexp_replace(i.indi_drug_seq, '^\s+|\s+$', '', 'g')
