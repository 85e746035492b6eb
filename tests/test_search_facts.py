"""Landed service responses, name resolution and id cohorts on made-up rows worked out by hand."""

from __future__ import annotations

import json

import pytest

from vigilo.operators import cohorts as co
from vigilo.operators import enrichment as en
from vigilo.operators import matching as mt

SCHEMA = "payload_id bigint, source string, query string, fetched_at string, payload string"


@pytest.fixture(scope="module")
def payloads(spark):
    """Made-up responses; the latest fetch of a query counts, also where it is broken."""
    study = {"protocolSection": {"identificationModule": {"nctId": "NCT1", "briefTitle": "t" * 121},
                                 "statusModule": {"overallStatus": "DONE", "startDateStruct": {"date": "2020-01"}}}}
    concept = {"drugGroup": {"conceptGroup": [{"tty": "BN"}, {"conceptProperties": [
        {"rxcui": "7", "name": "velnoxa 5 MG"}, {"rxcui": "8", "name": ""}, {"rxcui": "9", "name": "Brandex"}]}]}}
    item = {"className": "Testins", "classType": "EPC"}
    approval = {"results": [{"application_number": "N1", "sponsor_name": "Acme", "products": [{"route": "ORAL"}],
                             "submissions": [{"submission_status_date": "2022"}, {"submission_status_date": "2001"}]}]}
    rows = [
        ("concepts", "velnoxa", "1", {"drugGroup": {}}), ("concepts", "velnoxa", "2", concept),
        ("concepts", "broken", "1", concept), ("concepts", "broken", "2", "{not json"),
        ("classes", "7", "1", {"rxclassDrugInfoList": {"rxclassDrugInfo": [{"rxclassMinConceptItem": item}]}}),
        ("approvals", "velnoxa", "1", approval),
        ("labels", "velnoxa", "1", {"results": [{"boxed_warning": ["w" * 601, "second"]}]}),
        ("labels", "plain", "1", {"results": [{}]}),
        ("recalls", "velnoxa", "1", {"results": [{"recall_number": f"R{i}"} for i in range(7)]}),
        ("trials", "velnoxa", "1", {"studies": [study, {}]}),
        ("lit_search", "velnoxa", "1", {"esearchresult": {"idlist": ["11", "12"]}}),
        ("lit_summary", "velnoxa", "1", {"result": {"uids": ["11"], "11": {"title": "A case", "pubdate": "2021"}}}),
    ]
    return spark.createDataFrame([(i, s, q, at, p if isinstance(p, str) else json.dumps(p))
                                  for i, (s, q, at, p) in enumerate(rows)], SCHEMA)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_concepts_classes_and_approvals(payloads):
    assert rows_of(en.drug_concepts(payloads)) == [("velnoxa", "7", "velnoxa 5 MG", ["velnoxa 5 MG", "Brandex"])]
    assert rows_of(en.drug_classes(payloads)) == [("7", "Testins", "EPC")]
    # The last submission listed is the first approval.
    assert rows_of(en.drug_approvals(payloads)) == [("velnoxa", "N1", "Acme", "", "ORAL", "", "2001", "2022")]


def test_warnings_recalls_trials_and_literature(payloads):
    assert rows_of(en.boxed_warnings(payloads)) == [("velnoxa", "w" * 601, "w" * 600 + "...")]
    assert [(r[1], r[2]) for r in rows_of(en.drug_recalls(payloads))] == [(i + 1, f"R{i}") for i in range(5)]
    full, bare = rows_of(en.clinical_trials(payloads))
    assert full[1:3] == (1, "NCT1") and full[3] == "t" * 117 + "..." and full[4:6] == ("DONE", "2020-01")
    assert full[6].endswith("/NCT1") and bare == ("velnoxa", 2, "", "", "", "", "")
    first, second = rows_of(en.literature(payloads))
    assert first[1:5] == (1, "11", "A case", "2021") and second[1:5] == (2, "12", "", "")


def test_drugs_are_resolved_directly_or_by_near_spelling(spark, payloads):
    names = spark.createDataFrame([("VELNOXA", "velnoxa", "", ""), ("BRANDEX FORTE", "brandex forte", "", ""),
                                   ("ORVALINE", "orvaline", "", "")],
                                  "drugname string, drugname_norm string, prod_ai string, prod_ai_norm string")
    concepts = en.drug_concepts(payloads).withColumnRenamed("query", "qkey")
    asked = spark.createDataFrame([(1, "velnoxa"), (2, "orvalin3"), (3, "nothing")], "request_id bigint, q string")
    # The related name "Brandex" finds a second name for the first search.
    direct = [(1, "BRANDEX FORTE"), (1, "VELNOXA")]
    assert rows_of(mt.match_synonyms(asked, names, concepts)) == direct
    assert rows_of(mt.resolve_drugs(asked, names, concepts)) == [(*d, "direct") for d in direct] + [
        (2, "ORVALINE", "fuzzy")]


def test_manufacturer_tiers(spark):
    keys = spark.createDataFrame([("acme",), ("acme labs",), ("orvane pharma",)], "canonical_mfr string")
    asked = spark.createDataFrame([(1, "acme"), (2, "acm"), (3, "orvene pharma")], "request_id bigint, q string")
    assert rows_of(mt.resolve_manufacturers(asked, keys)) == [
        (1, "acme", "exact", 1), (2, "acme", "substring", 1), (2, "acme labs", "substring", 2),
        (3, "orvane pharma", "fuzzy", 1)]


def test_strong_terms_or_the_best_one(spark):
    scored = spark.createDataFrame([(1, 1, "A", 100.0), (1, 2, "B", 80.0), (1, 3, "C", 79.9), (2, 1, "D", 60.0),
                                    (2, 2, "E", 59.0)], "request_id bigint, rank int, term string, score double")
    assert rows_of(mt.select_reaction_terms(scored)) == [(1, "A"), (1, "B"), (2, "D")]


def test_listed_ids_pass_the_filters_of_their_request(spark):
    """Quarter and role must hold for one and the same drug record."""
    drugs = spark.createDataFrame([("a", "2024Q1", "PS"), ("b", "2024Q1", "SS"), ("b", "2024Q2", "PS"),
                                   ("c", "2024Q1", "PS")], "primaryid string, year_q string, role_cod string")
    ids = spark.createDataFrame([(1, ["a", "a", "b", "x"]), (2, ["b"])], "request_id bigint, ids array<string>")
    asked = spark.createDataFrame([(1, ["2024Q1"], "PS"), (2, [], "all")],
                                  "request_id bigint, quarters array<string>, role_filter string")
    assert rows_of(co.batch_cohort_by_ids(drugs, ids, asked)) == [(1, "a"), (2, "b")]
