"""Report pages and answers per search over made-up cases, with every number worked out by hand."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.hand_tables import raw_tables
from vigilo.jobs import search
from vigilo.operators import evidence
from vigilo.sources.tables import ReportData

# Current cases: 110 (2024Q2, ALPHA and BETA), 21 (2024Q1, BETA and ALPHA), 31 (2024Q2, ALPHA), 41 (no drug).
REQUESTS = [
    (1, "drug", " Alpha", "all", [], 5, None), (2, "manufacturer", "ACME Incorporated", "all", [], 5, None),
    (3, "reaction", "nausea", "all", [], 5, None), (4, "cases", None, "PS", [], 5, '["31", "110", "999"]'),
    (5, "drug", "nothing like it at all", "all", [], 5, "41|21"), (6, "reaction", "NAUSEA", "C", ["2024Q2"], 1, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("hand"))
    for name, df in raw_tables(spark).items():
        df.write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame(REQUESTS, "request_id long, kind string, query string, role_filter string, quarters array<string>, top_n int, case_ids string").write.parquet(f"{path}/search_requests.parquet")
    names = {"drugGroup": {"conceptGroup": [{"conceptProperties": [{"rxcui": "7", "name": "alpha 5 MG"}, {"rxcui": "8", "name": "Alphabrand"}]}]}}
    spark.createDataFrame([(1, "concepts", "alpha", "2024", json.dumps(names))],
                          "payload_id long, source string, query string, fetched_at string, payload string").write.parquet(f"{path}/api_payloads.parquet")
    spark.createDataFrame([("sick", "nausea")], "phrase string, fragment string").write.parquet(f"{path}/lay_synonyms.parquet")
    return path


def panels(page, request_id):
    found = defaultdict(dict)
    for row in page.where(F.col("request_id") == request_id).collect():
        found[row["panel"]][row["key"]] = row["rank"] if row["value"] is None else row["value"]
    return found


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_answers_per_reaction_search(spark, folder):
    answers = search.ReactionAnswers(search.SearchContext(spark, folder))
    assert rows_of(answers.kpis()) == [(3, 1, 2, 1, 1, 0, 1, 50.0, 50.0), (6, 1, 1, 1, 1, 0, 1, 100.0, 100.0)]
    assert rows_of(answers.top_drugs()) == [(3, 1, "ALPHA", 2), (3, 2, "BETA", 1), (6, 1, "BETA", 1)]
    assert rows_of(answers.outcomes()) == [(3, "DE", "Death", 1), (3, "HO", "Hospitalization", 1), (6, "DE", "Death", 1)]
    assert rows_of(answers.trend()) == [(3, "2024Q2", 2), (6, "2024Q2", 1)]


def test_display_names(spark, folder):
    assert dict(rows_of(search.preferred_drug_name(spark, folder)))[1] == "Alphabrand"


def test_case_listings_of_every_kind_of_request(spark, folder):
    listed = search.case_listing_page(spark, folder, page_size=2)
    found = defaultdict(list)
    for row in listed.orderBy("request_id", "position").collect():
        found[row["request_id"]].append((row["position"], row["page"], row["primaryid"], row["drug_name"]))
    assert dict(found) == {
        1: [(1, 1, "110", "ALPHA"), (2, 1, "21", "BETA"), (3, 2, "31", "ALPHA")],
        2: [(1, 1, "110", "ALPHA"), (2, 1, "21", "BETA")], 3: [(1, 1, "110", "ALPHA"), (2, 1, "31", "ALPHA")],
        4: [(1, 1, "110", "ALPHA"), (2, 1, "31", "ALPHA")], 5: [(1, 1, "21", "BETA")], 6: [(1, 1, "110", "BETA")]}


def test_signal_summaries_count_the_cases_of_a_pair(spark, folder):
    data = ReportData(spark, folder)
    flagged = spark.createDataFrame([("ALPHA", "Nausea", 2, 2.04, 4.0, True), ("BETA", "Rash", 2, 1.0, 1.0, False)],
                                    "drugname string, pt string, a long, prr double, chi2 double, signal boolean")
    row, = evidence.signal_summaries(flagged, data.demo_slim, data.drug_slim, data.reac_slim, data.outc_slim).collect()
    assert tuple(row)[:10] == ("ALPHA", "Nausea", 2, 2.04, 4.0, 2, 1, 1, "2024Q2", "2024Q2")
    assert all(text in row["summary"] for text in ("2 reports", "ALPHA", "Nausea", "2.0 times", "1 of these patients"))
