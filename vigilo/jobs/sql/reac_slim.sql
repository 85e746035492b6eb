SELECT * FROM reac_slim
