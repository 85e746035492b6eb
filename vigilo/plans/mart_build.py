"""The 21 marts: their builders, a resumable build, catalog registration and compaction."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vigilo.operators import marts, slim
from vigilo.sources import layers, store
from vigilo.sources.tables import ReportData

MART_NAMES = (
    "demo_slim", "drug_slim", "reac_slim", "outc_slim", "rpsr_slim", "indi_slim",
    "drug_summary", "reaction_summary", "manufacturer_summary",
    "fact_drug_quarter", "fact_reaction_quarter", "fact_manufacturer_quarter",
    "postings_quarter", "postings_drug", "postings_drug_role", "postings_reaction", "postings_manufacturer",
    "manufacturer_dictionary", "dose_buckets", "kpi_snapshot", "drug_dictionary",
)
# Stored partitioned by quarter, so quarter filters prune files.
PARTITIONED = ("demo_slim", "drug_slim", "reac_slim", "outc_slim", "rpsr_slim", "indi_slim",
               "fact_drug_quarter", "fact_reaction_quarter", "fact_manufacturer_quarter")
# The most-read marts, rewritten by compaction.
HOT_MARTS = ("demo_slim", "drug_slim", "reac_slim", "outc_slim", "rpsr_slim", "indi_slim",
             "fact_drug_quarter", "fact_reaction_quarter", "drug_dictionary", "manufacturer_dictionary")

STATUS_SCHEMA = T.StructType([T.StructField("mart", T.StringType()), T.StructField("status", T.StringType()),
                              T.StructField("n_rows", T.LongType())])


def builders(data: ReportData) -> dict[str, Callable[[], DataFrame]]:
    """Lazy builder of every mart from the raw tables of ``data``."""
    return {
        "demo_slim": lambda: data.demo_slim,
        "drug_slim": lambda: data.drug_slim,
        "reac_slim": lambda: data.reac_slim,
        "outc_slim": lambda: data.outc_slim,
        "rpsr_slim": lambda: data.rpsr_slim,
        "indi_slim": lambda: data.indi_slim,
        "drug_summary": lambda: marts.drug_summary(data.drug_slim),
        "reaction_summary": lambda: marts.reaction_summary(data.reac_slim),
        "manufacturer_summary": lambda: marts.manufacturer_summary(data.demo_slim),
        "fact_drug_quarter": lambda: marts.fact_drug_quarter(data.drug_slim),
        "fact_reaction_quarter": lambda: marts.fact_reaction_quarter(data.reac_slim),
        "fact_manufacturer_quarter": lambda: marts.fact_manufacturer_quarter(data.demo_slim),
        "postings_quarter": lambda: marts.postings_quarter(data.demo_slim),
        "postings_drug": lambda: marts.postings_drug(data.drug_slim),
        "postings_drug_role": lambda: marts.postings_drug_role(data.drug_slim),
        "postings_reaction": lambda: marts.postings_reaction(data.reac_slim),
        "postings_manufacturer": lambda: marts.postings_manufacturer(data.demo_slim),
        "manufacturer_dictionary": lambda: marts.manufacturer_dictionary(data.demo_slim),
        "dose_buckets": lambda: slim.dose_buckets(data.drug_slim),
        "kpi_snapshot": lambda: marts.kpi_snapshot(data.demo_slim, data.drug_slim, data.reac_slim, data.outc_slim),
        "drug_dictionary": lambda: marts.drug_dictionary(data.drug_slim),
    }


def build(spark: SparkSession, data: ReportData, target: str, force: bool = False,
          names: Sequence[str] = MART_NAMES) -> DataFrame:
    """Build the marts missing a complete version under ``target`` (all of them with ``force``).

    Slim tables are checkpointed once and shared by the marts derived from them. Returns
    (mart, status, n_rows) with status 'built' or 'skipped'.
    """
    from vigilo.session import share

    todo = [m for m in names if force or store.latest_complete(spark, f"{target}/{m}") is None]
    if todo:
        for attr in ("demo_slim", "drug_slim", "reac_slim", "outc_slim"):
            setattr(data, attr, share(getattr(data, attr)))
    make = builders(data)
    rows = []
    for m in names:
        table_dir = f"{target}/{m}"
        if m in todo:
            store.write_version(make[m](), table_dir, ["year_q"] if m in PARTITIONED else None)
            status = "built"
        else:
            status = "skipped"
        n = layers.read(spark, target, m).count()
        rows.append((m, status, int(n)))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


class MartData:
    """Marts read from their newest complete stored version, derived from raw when absent."""

    def __init__(self, spark: SparkSession, target: str, fallback: ReportData | None = None):
        self.spark, self.target, self.fallback = spark, target, fallback

    @property
    def case_quarters(self) -> DataFrame:
        """(primaryid, year_q) of every current case."""
        return self.demo_slim.select("primaryid", "year_q").distinct()

    def __getattr__(self, name: str):
        if name not in MART_NAMES:
            # Current tables, search requests and the like come from the data folder.
            if name.startswith("_") or self.fallback is None:
                raise AttributeError(f"{name} is no mart and no data folder was given")
            return getattr(self.fallback, name)
        df = layers.read(self.spark, self.target, name)
        if df is None:
            if self.fallback is None:
                raise FileNotFoundError(f"no complete version of {name} under {self.target}")
            df = builders(self.fallback)[name]()
        return df


def _fold(spark: SparkSession, target: str, name: str) -> None:
    """Store a mart that carries changes anew, so one folder holds all of it."""
    layers.fold(spark, target, name, ["year_q"] if name in PARTITIONED else None)


def _make_room(spark: SparkSession, name: str) -> None:
    """Take an earlier table or view out of the way without deleting any data."""
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    elif kind == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    else:
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_replaced_{store.new_version().replace('-', '_')}")


def register(spark: SparkSession, target: str, database: str = "ae", names: Sequence[str] = MART_NAMES) -> DataFrame:
    """Point ``database.<mart>`` catalog names at the newest complete stored marts.

    A mart stored by quarter becomes a view that gives its columns in order and the empty
    quarter label as empty text; the others become external tables. An earlier managed table
    of the same name is renamed, since dropping it would delete its data.
    Returns (table_name, n_rows).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for m in names:
        _fold(spark, target, m)
        path = store.latest_complete(spark, f"{target}/{m}")
        if path is None:
            raise FileNotFoundError(f"mart {m} has no complete version under {target}")
        name = f"{database}.{m}"
        _make_room(spark, name)
        if m in PARTITIONED:
            columns = ", ".join("coalesce(year_q, '') AS year_q" if c == "year_q" else f"`{c}`"
                                for c in store.read_version(spark, path).columns)
            spark.sql(f"CREATE VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")
        else:
            spark.catalog.createTable(name, path=path, source="parquet")
        rows.append((name, int(spark.table(name).count())))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def compact_marts(spark: SparkSession, target: str, out: str, names: Sequence[str] = HOT_MARTS) -> DataFrame:
    """Rewrite the hot marts into fewer, larger files under ``out``; (table_name, n_rows)."""
    rows = []
    for m in names:
        _fold(spark, target, m)
        src = store.latest_complete(spark, f"{target}/{m}")
        if src is None:
            raise FileNotFoundError(f"mart {m} has no complete version under {target}")
        path = store.compact(spark, src, f"{out}/{m}", store.read_version(spark, src).columns[0])
        rows.append((m, int(store.read_version(spark, path).count())))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame(rows, schema)
