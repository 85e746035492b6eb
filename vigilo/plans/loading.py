"""Stored results of loading: raw tables from extracts, current tables and set-aside rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.operators import curate, quality
from vigilo.plans import mart_build
from vigilo.session import share
from vigilo.sources import store
from vigilo.sources.extracts import parse_lines, split_tables
from vigilo.sources.raw import REPORT_TABLES
from vigilo.sources.tables import ReportData


def write_tables(tables: dict[str, DataFrame], target: str) -> None:
    """Store every table as a new version under ``target/<table>``."""
    for name, df in tables.items():
        store.write_version(df, f"{target}/{name}")


def write_current(spark: SparkSession, raw: dict[str, DataFrame], target: str) -> DataFrame:
    """Store the current demo rows and the six pruned child tables; returns the winning versions.

    ``target/row_counts`` keeps the rows of each table before and after curation.
    """
    winners = share(curate.winning_versions(raw["demo"]))
    write_tables(curate.current_tables(raw, winners), target)
    after = {t: store.read_latest(spark, f"{target}/{t}") for t in raw}
    store.write_version(curate.row_count_log(raw, after), f"{target}/row_counts")
    return winners


def load_to_marts(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Take landed extract lines to raw tables, a quarantine, current tables and marts under ``target``.

    Every run stores a new complete version of each table, so new or changed files show in all
    that they affect. Returns the stored rows per ``stage`` and ``table_name``.
    """
    write_tables(split_tables(share(parse_lines(lines))), f"{target}/raw")
    raw = {t: store.read_latest(spark, f"{target}/raw/{t}") for t in REPORT_TABLES}
    checked = {t: share(quality.failing_reason(df, None if t == "demo" else raw["demo"])) for t, df in raw.items()}
    write_tables({t: df.where("reason IS NOT NULL") for t, df in checked.items()}, f"{target}/quarantine")
    good = {t: df.where("reason IS NULL").select(*raw[t].columns) for t, df in checked.items()}
    write_current(spark, good, f"{target}/current")
    built = mart_build.build(spark, ReportData(spark, target, good), f"{target}/marts", force=True)

    stored = [store.read_latest(spark, f"{target}/{stage}/{t}")
              .agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(stage).alias("stage"), F.lit(t).alias("table_name"), "n_rows")
              for stage in ("raw", "quarantine", "current") for t in REPORT_TABLES]
    return reduce(DataFrame.union, stored, built.select(F.lit("mart").alias("stage"), F.col("mart").alias("table_name"), "n_rows"))
