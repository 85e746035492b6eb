"""Bitmap indexes against id cohorts, and term clusters on planted synonyms (made up for the test)."""

from __future__ import annotations

import random

from vigilo.operators import cohorts, evidence, term_clusters


def test_planted_synonyms_fall_together(spark):
    draw = random.Random(5)
    groups = {"rash": ["rash", "skin eruption", "exanthem"], "fever": ["fever", "pyrexia"]}
    drugs = {"rash": ["a1", "a2", "a3"], "fever": ["b1", "b2", "b3"]}
    cases = [(str(i), draw.choice(groups[g]), draw.choice(drugs[g])) for i, g in enumerate(["rash", "fever"] * 300)]
    cases += [(f"x{i}", "odd one", "c1") for i in range(20)] + [("y", "rare", "a1"), ("y", " ", "a1")]
    drug = spark.createDataFrame([(i, a) for i, _, a in cases], "primaryid string, prod_ai_norm string")
    reac = spark.createDataFrame([(i, t) for i, t, _ in cases], "primaryid string, pt_norm string")
    found = {r["pt_norm"]: r["cluster"] for r in term_clusters.term_clusters(drug, reac).collect()}
    assert {frozenset(t for t in found if found[t] == c) for c in found.values()} == {
        frozenset(groups["rash"]), frozenset(groups["fever"]), frozenset({"odd one"}), frozenset({"rare"})}
    assert found == {r["pt_norm"]: r["cluster"] for r in term_clusters.term_clusters(drug.repartition(3), reac).collect()}


def test_drugs_are_compared_with_their_class(spark):
    # Made up: drug a has cases 1-4, b has 4-6 in the same class, c has a class of its own.
    members = spark.createDataFrame([("X", "a"), ("X", "b"), ("Y", "c")], "class_name string, drug string")
    drug = spark.createDataFrame([(str(i), n, r) for n, ids, r in (("a", (1, 2, 3, 4), "PS"), ("b", (4, 5, 6), "PS"), ("c", (7, 8, 9), "PS"),
                                                                   ("a", (5,), "SS")) for i in ids], "primaryid string, drugname_norm string, role_cod string")
    reac = spark.createDataFrame([(str(i), "rash") for i in (1, 2, 4, 5, 7, 8, 9, 9)], "primaryid string, pt_norm string")
    found = {r["drug"]: tuple(r)[3:] for r in evidence.class_comparison(members, drug, reac).collect()}
    assert found == {"a": (4, 3, 0.75, 2, 0.5, 1.5), "c": (3, 3, 1.0, 0, None, None)}
