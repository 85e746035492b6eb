SELECT primaryid, year_q, sex, age, occr_country FROM demo_slim
WHERE primaryid IN (SELECT primaryid FROM outc_slim WHERE outc_cod = 'DE')
