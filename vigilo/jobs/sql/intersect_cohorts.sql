SELECT primaryid FROM drug_slim WHERE drugname IN ('VELNOXA')
INTERSECT
SELECT primaryid FROM reac_slim WHERE pt IN ('Fatigue')
