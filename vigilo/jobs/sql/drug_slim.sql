SELECT * FROM drug_slim
