SELECT DISTINCT primaryid FROM demo_slim WHERE canonical_mfr IN ('orvane pharmaceuticals')
