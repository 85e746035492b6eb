"""Versioned mart store, resumable builds, compaction and quarter merges."""

from __future__ import annotations

from pathlib import Path

from tests.compare import rows_key, spark_rows
from vigilo.plans import mart_build
from vigilo.sources import store
from vigilo.sources.tables import ReportData


def test_resume_skips_complete_marts(spark, tiny, scratch):
    data = ReportData(spark, tiny)
    first = {r.mart: (r.status, r.n_rows) for r in mart_build.build(spark, data, scratch).collect()}
    assert len(first) == 21 and all(s == "built" for s, _ in first.values())
    second = {r.mart: (r.status, r.n_rows) for r in
              mart_build.build(spark, ReportData(spark, tiny), scratch).collect()}
    assert all(s == "skipped" for s, _ in second.values())
    assert {m: n for m, (_, n) in first.items()} == {m: n for m, (_, n) in second.items()}
    # A partial version without its completion marker is never read.
    partial = Path(scratch) / "drug_summary" / "v=9999999999999999-partial"
    partial.mkdir()
    (partial / "part-00000.parquet").write_bytes(b"made-up torn file for the test")
    assert not store.latest_complete(spark, f"{scratch}/drug_summary").endswith("-partial")
    again = mart_build.build(spark, ReportData(spark, tiny), scratch, names=("drug_summary",)).first()
    assert again.status == "skipped"


def same_rows(left, right) -> bool:
    assert left.columns == right.columns
    return rows_key(spark_rows(left)) == rows_key(spark_rows(right))


def test_stored_marts_equal_their_plans(spark, odd, scratch):
    """The odd tables hold invalid quarters, whose label is empty text and not NULL."""
    mart_build.build(spark, ReportData(spark, odd), scratch)
    plans = mart_build.builders(ReportData(spark, odd))
    stored = mart_build.MartData(spark, scratch)
    assert stored.demo_slim.where("year_q = ''").count() > 0
    for name in mart_build.MART_NAMES:
        assert same_rows(getattr(stored, name), plans[name]()), name
    mart_build.register(spark, scratch, "ae_odd", ("demo_slim", "fact_drug_quarter"))
    assert same_rows(spark.table("ae_odd.demo_slim"), stored.demo_slim)
    mart_build.compact_marts(spark, scratch, f"{scratch}/compacted")
    for name in mart_build.HOT_MARTS:
        before = store.latest_complete(spark, f"{scratch}/{name}")
        after = store.latest_complete(spark, f"{scratch}/compacted/{name}")
        assert same_rows(store.read_version(spark, after), getattr(stored, name)), name
        assert store.size_and_files(spark, after)[1] <= store.size_and_files(spark, before)[1], name


def test_registering_keeps_the_data_of_a_managed_table(spark, tiny, scratch):
    mart_build.build(spark, ReportData(spark, tiny), scratch, names=("drug_summary",))
    spark.sql("CREATE DATABASE IF NOT EXISTS ae_own")
    spark.range(3).write.saveAsTable("ae_own.drug_summary")
    mart_build.register(spark, scratch, "ae_own", ("drug_summary",))
    kept = [t.name for t in spark.catalog.listTables("ae_own") if t.name.startswith("drug_summary_replaced_")]
    assert len(kept) == 1 and spark.table(f"ae_own.{kept[0]}").count() == 3


def test_catalog_tables_match_marts_and_reregister(spark, tiny, scratch):
    names = ("drug_summary", "reac_slim")
    mart_build.build(spark, ReportData(spark, tiny), scratch, names=names)
    for _ in range(2):
        out = {r.table_name: r.n_rows for r in mart_build.register(spark, scratch, "ae_test", names).collect()}
        for m in names:
            stored = store.read_latest(spark, f"{scratch}/{m}")
            cols = sorted(stored.columns)
            table = spark.table(f"ae_test.{m}")
            assert out[f"ae_test.{m}"] == stored.count()
            assert rows_key(spark_rows(table.select(cols))) == rows_key(spark_rows(stored.select(cols)))
    spark.sql("USE ae_test")
    assert spark.table("drug_summary").count() == out["ae_test.drug_summary"]
    spark.sql("USE default")
