SELECT DISTINCT primaryid FROM demo_slim WHERE year_q IN ('2024Q1', '2024Q2')
