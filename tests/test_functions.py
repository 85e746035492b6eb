"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigilo.functions import text as tx
from vigilo.functions.display import display_name
from vigilo.functions.similarity import lcs_length, token_set_score, token_set_similarity
from vigilo.operators.measures import age_group, dose_label


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_canonical_manufacturer(spark):
    got = _one(spark, ["Johnson & Johnson", "Co Ltd", "Acme S.A.", "Lérin Santé GmbH", None,
                       "  Orvane Pharmaceuticals, Inc. ", "ORVANE PHARMACEUTICALS CO., LTD.", "Taco Inc"],
               tx.canonical_manufacturer)
    assert got == ["johnson johnson", "", "acme s a", "lérin santé", "", "orvane pharmaceuticals",
                   "orvane pharmaceuticals", "taco"]


def test_canonical_manufacturer_is_idempotent(spark):
    vals = ["Acme Inc. Ltd", "GmbH & Co. KG", "Zeta  Labs plc", "é-Pharma S.A.", "", "kk"]
    once = _one(spark, vals, tx.canonical_manufacturer)
    twice = _one(spark, once, tx.canonical_manufacturer)
    assert once == twice


def test_quarter_label(spark):
    got = _one(spark, ["2024 q1", "2024Q5", " 2019 Q3", "2019-Q3", "2022q1", None, "\t2020Q2\n"], tx.quarter_label)
    assert got == ["2024Q1", "", "2019Q3", "", "2022Q1", "", "2020Q2"]


def test_lenient_number(spark):
    vals = ["NA", "n/a", "v2", "1,000", "5d", "NaN", "Infinity", "", " 2", "2.0", "-1", "999", ".5", "17.5"]
    got = _one(spark, vals, tx.lenient_number)
    assert got == [None] * 8 + [2.0, 2.0, -1.0, 999.0, 0.5, 17.5]


def test_case_version(spark):
    got = _one(spark, ["2", "2.0", " 2", "v2", "NA", None, "10", "3.9"], tx.case_version)
    assert got == [2, 2, 2, 0, 0, 0, 10, 3]


def test_clean_name(spark):
    got = _one(spark, [" VELNOXA  TABLET ", "Rash.", "Nausea \t", "a.b.", None, "...", "x ;: !"], tx.clean_name)
    assert got == ["VELNOXA TABLET", "Rash", "Nausea", "a.b", None, "", "x"]
    assert _one(spark, got, tx.clean_name) == got


def test_display_name(spark):
    df = spark.createDataFrame([
        ("24 HR alpha 500 MG Extended Release Oral Tablet [Brandex]", "alpha"),
        ("co-trimoxazole 800 MG / trimethoprim 160 MG Oral Tablet", "bactrim"),
        ("[Only] 10 mg tablet", "only"),
        ("", "velnoxa "),
    ], "name string, query string")
    got = [r[0] for r in df.select(display_name(F.col("name"), F.col("query"))).collect()]
    assert got == ["24 Alpha (Brandex)", "Co-Trimoxazole / Trimethoprim", "Only (Only)", "Velnoxa"]


def test_age_groups(spark):
    got = _one(spark, [17.0, 17.5, 35.0, 35.1, 65.0, 66.0, -1.0, None, 0.0, 999.0], age_group, "double")
    assert got == ["0-17", "18-35", "18-35", "36-50", "51-65", "66+", None, None, "0-17", "66+"]


def test_dose_label(spark):
    df = spark.createDataFrame([("5", "MG"), (None, "MG"), (None, None), (" 1,000 ", " "), ("", "ml")],
                               "dose_amt string, dose_unit string")
    got = [r[0] for r in df.select(dose_label()).collect()]
    assert got == ["5 MG", "Not reported MG", "Not reported", "1,000", "Not reported ml"]


def _lcs_table(a: str, b: str) -> int:
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            d[i + 1][j + 1] = d[i][j] + 1 if x == y else max(d[i][j + 1], d[i + 1][j])
    return d[-1][-1]


def test_lcs_matches_table_model():
    import random

    rnd = random.Random(7)
    for _ in range(2000):
        a = "".join(rnd.choice("ab cé") for _ in range(rnd.randint(0, 14)))
        b = "".join(rnd.choice("abc é") for _ in range(rnd.randint(0, 14)))
        assert lcs_length(a, b) == _lcs_table(a, b)


def test_token_set_score_examples():
    assert round(token_set_score("metfromin", "metformin"), 1) == 88.9
    assert round(token_set_score("widgot", "widget"), 1) == 83.3
    assert token_set_score("b a", "a b c") == 100.0
    assert token_set_score("", "a") == 0.0
    assert token_set_score("dizziness", "dizziness postural") == 100.0


def test_similarity_column_matches_python(spark):
    pairs = [("rash", "rash pruritic"), ("velnoxa", "velnoxatib"), ("", "x"), ("a b", "b a"), ("zz", "qq")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(token_set_similarity("a", "b")).collect()]
    assert got == [token_set_score(a, b) for a, b in pairs]
