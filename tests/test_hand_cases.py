"""Hand-worked cases: five made-up case versions with every decision worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.hand_tables import raw_tables
from vigilo.operators import cohorts as co
from vigilo.operators import listings as ls
from vigilo.operators import marts
from vigilo.operators import measures as ms
from vigilo.operators import signals
from vigilo.jobs.analytics import global_kpis_frame, global_trend_frame
from vigilo.sources.tables import ReportData


@pytest.fixture(scope="module")
def data(spark):
    return ReportData(spark, "unused", raw_tables(spark))


def ids(df):
    return sorted(r["primaryid"] for r in df.collect())


def test_latest_versions(data):
    assert ids(data.winners) == ["110", "21", "31", "41"]


def test_drug_cohorts(data):
    assert ids(co.cohort_by_drug(data.drug_slim, ["ALPHA"], [], "all")) == ["110", "21", "31"]
    assert ids(co.cohort_by_drug(data.drug_slim, ["ALPHA"], [], "PS")) == ["110", "31"]
    assert ids(co.cohort_by_drug(data.drug_slim, [], [], "all")) == []


def test_outcome_kpis(data):
    cohort = co.cohort_by_drug(data.drug_slim, ["ALPHA"], [], "all")
    k = ms.outcome_kpis(cohort, data.outc_slim).first()
    assert (k.cases, k.deaths, k.hospitalisations, k.life_threatening, k.serious) == (3, 1, 1, 0, 2)


def test_outcome_kpis_of_empty_cohort(data):
    cohort = co.cohort_by_drug(data.drug_slim, ["NOPE"], [], "all")
    k = ms.outcome_kpis(cohort, data.outc_slim).first()
    assert (k.cases, k.deaths, k.serious, k.death_pct) == (0, 0, 0, 0.0)


def test_top_reactions_ages_and_co_reported(data):
    cohort = co.cohort_by_drug(data.drug_slim, ["ALPHA"], [], "all")
    top = ms.top_counts(co.restrict(data.reac_slim, cohort), "pt", 20).collect()
    assert [(r.pt, r.n_cases) for r in top] == [("Nausea", 2), ("Rash", 2)]
    ages = ms.age_distribution(cohort, data.demo_slim).collect()
    assert [(r.age_group, r.n_cases) for r in ages] == [("18-35", 1), ("51-65", 1)]
    others = co.restrict(data.drug_slim.where(~F.col("drugname").isin("ALPHA")), cohort)
    assert [(r.drugname, r.n_cases) for r in ms.top_counts(others, "drugname", 20).collect()] == [("BETA", 2)]


def test_global_kpis_role_only_changes_drugs(data):
    k = global_kpis_frame(data, [], "C").first()
    assert (k.cases, k.unique_drugs, k.unique_reactions) == (4, 1, 3)


def test_global_trend(data):
    assert [tuple(r) for r in global_trend_frame(data, [], "all").collect()] == [("2024Q1", 1), ("2024Q2", 3)]
    assert [tuple(r) for r in global_trend_frame(data, [], "PS").collect()] == [("2024Q1", 1), ("2024Q2", 2)]


def test_manufacturers_and_outcome_lists(data):
    got = sorted(tuple(r) for r in marts.manufacturer_summary(data.demo_slim).collect())
    assert got == [("acme", 2), ("théa", 1)]
    lists = {r.primaryid: r.outcomes for r in ls.outcome_lists(data.outc_slim).collect()}
    assert lists["110"] == "DE, HO"


def test_movers(data):
    got = {r.drugname: r.delta for r in signals.trending(marts.fact_drug_quarter(data.drug_slim), "drugname").collect()}
    assert got == {"ALPHA": 1, "BETA": 0}
