"""Lazy access to the raw, current-version and slim report tables of one data folder.

``ReportData`` derives every table on first use and keeps the lazy plan, so a job that
needs only ``reac_slim`` and ``drug_slim`` reads only the demo, drug and reac files and
only the columns those plans touch.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vigilo.functions import text as tx
from vigilo.operators import curate, slim
from vigilo.sources.raw import REPORT_TABLES, read_report_table, read_table


class ReportData:
    """The report tables of ``data_dir`` and everything derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._raw = dict(raw or {})

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_report_table(self.spark, self.data_dir, name)
        return self._raw[name]

    def table(self, name: str) -> DataFrame:
        """Any other table of the folder (requests, payloads, synonyms, extract lines)."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def winners(self) -> DataFrame:
        """(caseid, primaryid, quarter, version) of every current case version."""
        return curate.winning_versions(self.raw("demo"))

    @cached_property
    def case_quarters(self) -> DataFrame:
        """(primaryid, year_q) of every current case, read from the four columns that pick winners."""
        return self.winners.select("primaryid", tx.quarter_label("quarter").alias("year_q")).distinct()

    @cached_property
    def current_demo(self) -> DataFrame:
        return curate.latest_case_versions(self.raw("demo"))

    def pruned(self, name: str) -> DataFrame:
        """Child rows of current versions, repeats kept."""
        return curate.prune_children(self.raw(name), self.winners)

    def current(self, name: str) -> DataFrame:
        """Current-version table; drug, ther and indi without exact duplicate rows."""
        if name == "demo":
            return self.current_demo
        df = self.pruned(name)
        return df.dropDuplicates() if name in curate.DEDUP_CHILDREN else df

    def all_current(self) -> dict[str, DataFrame]:
        return {t: self.current(t) for t in REPORT_TABLES}

    @cached_property
    def demo_slim(self) -> DataFrame:
        return slim.demo_slim(self.current_demo)

    @cached_property
    def drug_slim(self) -> DataFrame:
        # The group-by inside drug_slim absorbs exact repeats: no separate dedup pass.
        return slim.drug_slim(self.pruned("drug"))

    @cached_property
    def reac_slim(self) -> DataFrame:
        return slim.reac_slim(self.pruned("reac"))

    @cached_property
    def outc_slim(self) -> DataFrame:
        return slim.outc_slim(self.pruned("outc"))

    @cached_property
    def rpsr_slim(self) -> DataFrame:
        return slim.rpsr_slim(self.pruned("rpsr"))

    @cached_property
    def indi_slim(self) -> DataFrame:
        return slim.indi_slim(self.pruned("indi"))


def report_data(spark: SparkSession, source):
    """The tables of the data folder ``source``, or ``source`` itself where it holds tables already.

    So every job also answers from stored marts: pass ``plans.mart_build.MartData``.
    """
    return ReportData(spark, source) if isinstance(source, str) else source
