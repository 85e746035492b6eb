SELECT r.primaryid, r.year_q, r.pt, d.sex, d.age, d.occr_country FROM reac_slim r JOIN demo_slim d USING (primaryid)
