SELECT DISTINCT year_q FROM demo_slim WHERE year_q <> ''
