SELECT DISTINCT primaryid FROM reac_slim
WHERE pt IN ('Fatigue') AND primaryid IN (SELECT primaryid FROM drug_slim WHERE role_cod = 'SS')
