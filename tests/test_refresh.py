"""Marts kept up to date by deliveries equal marts built anew. Changed reports are made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.compare import rows_key, spark_rows
from vigilo.functions import text as tx
from vigilo.plans import mart_build, refresh
from vigilo.session import share
from vigilo.sources.raw import REPORT_TABLES
from vigilo.sources.tables import ReportData


def _raw(spark, folder):
    data = ReportData(spark, folder)
    return {t: data.raw(t) for t in REPORT_TABLES}


def _rows(df) -> list:
    return rows_key(spark_rows(df))


def test_a_delivery_leaves_what_a_full_build_leaves(spark, scratch, tiny):
    raw = _raw(spark, tiny)
    refresh.store_marts(spark, raw, scratch)
    stored = {m: _rows(getattr(mart_build.MartData(spark, scratch), m)) for m in mart_build.MART_NAMES}

    # The last quarter comes again: some reports are gone, some new, others newer or with another drug.
    last = raw["demo"].select(F.max(tx.quarter_label("quarter"))).first()[0]
    of_last = tx.quarter_label("quarter") == last
    pick = F.pmod(F.xxhash64("primaryid"), F.lit(5))
    ids = {c: F.concat(F.lit("9"), F.col(c)) for c in ("primaryid", "caseid")}
    again = {t: df.where(~of_last | (pick != 0)).unionByName(df.where(of_last & (pick == 3)).withColumns(ids)) for t, df in raw.items()}
    again["demo"] = again["demo"].withColumn("caseversion", F.when(of_last & (pick == 1), "9").otherwise(F.col("caseversion")))
    again["drug"] = again["drug"].withColumn("drugname", F.when(of_last & (pick == 2), "Newdrugol").otherwise(F.col("drugname")))
    again = {t: share(df) for t, df in again.items()}
    report = refresh.apply_quarter(spark, again, last, scratch).collect()

    plans = mart_build.builders(ReportData(spark, scratch, again))
    for row in report:
        before, now = Counter(stored[row["mart"]]), Counter(_rows(getattr(mart_build.MartData(spark, scratch), row["mart"])))
        assert now == Counter(_rows(plans[row["mart"]]())), row["mart"]
        assert tuple(row)[1:] == (before.total(), (before - now).total(), (now - before).total(), now.total()), row["mart"]
    assert {row["mart"] for row in report if row["rows_removed"] and row["rows_added"]} >= {"drug_slim", "postings_drug", "drug_summary"}

    repeated = refresh.apply_quarter(spark, again, last, scratch).collect()
    assert all(tuple(row)[1:] == (row["rows_after"], 0, 0, row["rows_after"]) for row in repeated)
