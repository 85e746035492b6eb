SELECT * FROM demo_slim
