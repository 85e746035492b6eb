"""Laws the jobs must keep on real-shaped data: repeats, partitioning and totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import rows_key, spark_rows
from vigilo.jobs import analytics
from vigilo.operators import cohorts as co
from vigilo.operators import marts
from vigilo.operators import measures as ms
from vigilo.sources.raw import REPORT_TABLES
from vigilo.sources.tables import ReportData


def _data(spark, tiny, transform=None) -> ReportData:
    base = ReportData(spark, tiny)
    raw = {t: base.raw(t) for t in REPORT_TABLES}
    if transform:
        raw = {t: transform(t, df) for t, df in raw.items()}
    return ReportData(spark, tiny, raw)


def test_repeated_child_rows_change_no_counts(spark, tiny):
    plain = _data(spark, tiny)
    doubled = _data(spark, tiny, lambda t, df: df if t == "demo" else df.unionByName(df))
    for build in (lambda d: marts.drug_summary(d.drug_slim), lambda d: marts.reaction_summary(d.reac_slim),
                  lambda d: ms.outcome_kpis(co.cohort_by_drug(d.drug_slim, ["VELNOXA"], [], "PS"), d.outc_slim)):
        assert rows_key(spark_rows(build(plain))) == rows_key(spark_rows(build(doubled)))


def test_partitioning_and_row_order_do_not_matter(spark, tiny):
    plain = _data(spark, tiny)
    shuffled = _data(spark, tiny, lambda t, df: df.repartition(7).orderBy(F.rand(5)))
    for build in (lambda d: d.current_demo, lambda d: d.drug_slim,
                  lambda d: ms.top_counts(co.restrict(d.reac_slim, co.cohort_by_drug(d.drug_slim, ["VELNOXA"], [], "PS")),
                                          "pt", 20)):
        assert rows_key(spark_rows(build(plain))) == rows_key(spark_rows(build(shuffled)))


def test_outcome_counts_are_ordered(spark, tiny):
    for role in ("PS", "all", "SS"):
        k = analytics.outcome_kpis(spark, tiny, role=role).first()
        assert 0 <= k.deaths <= k.serious <= k.cases
        assert 0 <= k.hospitalisations <= k.serious and 0 <= k.life_threatening <= k.serious


def test_trend_sums_to_cohort(spark, tiny):
    data = ReportData(spark, tiny)
    cohort = co.cohort_by_drug(data.drug_slim, ["VELNOXA"], [], "PS")
    total = sum(r.n_cases for r in ms.cohort_trend(cohort, data.demo_slim).collect())
    valid = co.restrict(data.demo_slim.where(F.col("year_q") != ""), cohort).select("primaryid").distinct().count()
    assert total == valid
    sexes = sum(r.n_cases for r in ms.sex_distribution(cohort, data.demo_slim).collect())
    assert sexes == cohort.count()


def test_posting_lengths_equal_summaries(spark, tiny):
    data = ReportData(spark, tiny)
    posting = {r.drugname: (len(r.primaryids), r.n_cases) for r in marts.postings_drug(data.drug_slim).collect()}
    summary = {r.drugname: r.n_cases for r in marts.drug_summary(data.drug_slim).collect()}
    assert {k: v[0] for k, v in posting.items()} == summary
    assert all(a == b for a, b in posting.values())
    bucketed = marts.bucketed_postings(data.drug_slim.where(F.col("drugname").isNotNull()), "drugname", 4)
    sums = {r.drugname: r.n for r in bucketed.groupBy("drugname").agg(F.sum("n_cases").alias("n")).collect()}
    assert {k: v for k, v in sums.items() if k in summary} == summary


def test_more_quarters_never_bring_back_retired_versions(spark, tiny):
    full = ReportData(spark, tiny).winners
    early = _data(spark, tiny, lambda t, df: df.where(F.col("quarter") < F.lit("2020")))
    retired_early = early.raw("demo").join(early.winners, "primaryid", "left_anti").select("primaryid")
    assert retired_early.join(full, "primaryid").count() == 0
