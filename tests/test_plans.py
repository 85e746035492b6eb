"""Physical plans: pruned scans, pushed filters, partition pruning, no row-at-a-time Python."""

from __future__ import annotations

from vigilo.jobs import analytics, listings, marts, search
from vigilo.operators import cohorts
from vigilo.plans import mart_build
from vigilo.sources.tables import ReportData


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm(spark, tiny):
    for job in (analytics.top_reactions_for_drug, analytics.outcome_kpis, analytics.global_kpis,
                marts.drug_summary, marts.kpi_snapshot):
        text = plan_text(job(spark, tiny))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_raw_scans_read_only_needed_columns(spark, tiny):
    text = plan_text(marts.drug_summary(spark, tiny))
    # The drug scan reads the two columns the summary needs, not all twenty-one.
    assert "ReadSchema: struct<primaryid:string,drugname:string>" in text


def test_current_cases_are_picked_without_a_join(spark, tiny):
    """Whole demo rows are shuffled once, however many cases there are."""
    text = plan_text(ReportData(spark, tiny).current_demo)
    assert "Join" not in text and text.count("hashpartitioning(caseid") == 1


def test_quarter_filter_prunes_stored_partitions(spark, tiny, scratch):
    mart_build.build(spark, ReportData(spark, tiny), scratch, names=("reac_slim",))
    stored = mart_build.MartData(spark, scratch).reac_slim
    text = plan_text(stored.where(stored.year_q.isin("2024Q1", "2024Q2")))
    assert "PartitionFilters: [coalesce(year_q" in text and "2024Q1" in text


def test_cohorts_read_narrow_columns(spark, tiny):
    """Batch cohorts scan the drug columns they join on, trends only those that pick a case's version."""
    data = ReportData(spark, tiny)
    names = spark.createDataFrame([(1, "VELNOXA")], "request_id bigint, drugname string")
    cohort = plan_text(cohorts.batch_cohort_by_drug(data.drug_slim, names, data.table("search_requests")))
    assert "drugname:string" in cohort and "dose_amt" not in cohort and "route" not in cohort
    trend = plan_text(analytics.global_trend(spark, tiny))
    assert "occr_country" not in trend and "dose_amt" not in trend


def test_jobs_answer_from_stored_marts(spark, odd, scratch):
    raw = ReportData(spark, odd)
    mart_build.build(spark, raw, scratch, names=("demo_slim", "drug_slim", "reac_slim", "outc_slim"))
    stored = mart_build.MartData(spark, scratch, fallback=raw)
    for job in (analytics.top_reactions_for_drug, analytics.outcome_kpis, analytics.global_kpis,
                analytics.global_trend, listings.drug_therapy, search.drug_search_batch):
        assert sorted(map(str, job(spark, stored).collect())) == sorted(map(str, job(spark, odd).collect()))


def test_posting_slices_hold_the_whole_index(spark, odd):
    """Slices of a key put together are its posting list."""
    slices = marts.posting_slices(spark, odd, buckets=4)
    for index, job, key in (("quarter", marts.postings_quarter, "year_q"), ("drug", marts.postings_drug, "drugname"),
                            ("drug_role", marts.postings_drug_role, "drug_role_key"),
                            ("reaction", marts.postings_reaction, "pt"),
                            ("manufacturer", marts.postings_manufacturer, "canonical_mfr")):
        joined: dict[str, list[str]] = {}
        for r in slices.where(slices["index"] == index).collect():
            joined.setdefault(r["key"], []).extend(r["primaryids"])
        assert {k: sorted(v) for k, v in joined.items()} == {r[key]: r["primaryids"] for r in job(spark, odd).collect()}
