"""Curation, slim-table and mart jobs over a folder of raw report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions import text as tx
from vigilo.operators import bitmaps, curate, marts, slim
from vigilo.operators.measures import rank_rows
from vigilo.plans import loading
from vigilo.session import share, work_folder
from vigilo.sources import store
from vigilo.sources.raw import REPORT_TABLES
from vigilo.sources.tables import ReportData


def curate_latest_cases(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the current tables and return the latest version of each case.

    ``target`` gets the current demo rows, the six child tables and the row counts before and
    after. Returns caseid, primaryid, version, quarter.
    """
    target = target or work_folder(spark, f"curated-{store.new_version()}")
    data = ReportData(spark, data_dir)
    winners = loading.write_current(spark, {t: data.raw(t) for t in REPORT_TABLES}, target)
    return winners.select("caseid", "primaryid", "version", "quarter")


def _store_by_quarter(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    return store.read_version(spark, store.write_version(df, work_folder(spark, f"slim/{name}"), ["year_q"]))


def demo_slim(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per current case, stored by quarter."""
    return _store_by_quarter(ReportData(spark, data_dir).demo_slim, "demo_slim")


def drug_slim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned drug records of current cases, stored by quarter."""
    return _store_by_quarter(ReportData(spark, data_dir).drug_slim, "drug_slim")


def reac_slim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reactions of current cases, stored by quarter."""
    return _store_by_quarter(ReportData(spark, data_dir).reac_slim, "reac_slim")


def outc_slim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct outcomes of current cases, stored by quarter."""
    return _store_by_quarter(ReportData(spark, data_dir).outc_slim, "outc_slim")


def rpsr_slim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct report sources of current cases, stored by quarter."""
    return _store_by_quarter(ReportData(spark, data_dir).rpsr_slim, "rpsr_slim")


def indi_slim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct indications of current cases, stored by quarter."""
    return _store_by_quarter(ReportData(spark, data_dir).indi_slim, "indi_slim")


def dose_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return slim.dose_buckets(ReportData(spark, data_dir).drug_slim)


def drug_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.drug_summary(ReportData(spark, data_dir).drug_slim)


def reaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.reaction_summary(ReportData(spark, data_dir).reac_slim)


def manufacturer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.manufacturer_summary(ReportData(spark, data_dir).demo_slim)


def fact_drug_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_drug_quarter(ReportData(spark, data_dir).drug_slim)


def fact_reaction_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_reaction_quarter(ReportData(spark, data_dir).reac_slim)


def fact_manufacturer_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_manufacturer_quarter(ReportData(spark, data_dir).demo_slim)


def postings_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.postings_quarter(ReportData(spark, data_dir).demo_slim)


def postings_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.postings_drug(ReportData(spark, data_dir).drug_slim)


def postings_drug_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.postings_drug_role(ReportData(spark, data_dir).drug_slim)


def postings_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.postings_reaction(ReportData(spark, data_dir).reac_slim)


def postings_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.postings_manufacturer(ReportData(spark, data_dir).demo_slim)


def manufacturer_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.manufacturer_dictionary(ReportData(spark, data_dir).demo_slim)


def drug_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.drug_dictionary(ReportData(spark, data_dir).drug_slim)


def drug_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.drug_search_terms(marts.drug_dictionary(ReportData(spark, data_dir).drug_slim))


def reaction_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.reaction_vocabulary(ReportData(spark, data_dir).reac_slim)


def quarter_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.quarter_list(ReportData(spark, data_dir).demo_slim)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dataset_profile(ReportData(spark, data_dir).demo_slim)


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ReportData(spark, data_dir)
    return marts.kpi_snapshot(data.demo_slim, data.drug_slim, data.reac_slim, data.outc_slim)


def leaderboard(spark: SparkSession, data_dir: str, n_drugs: int = 20, n_reactions: int = 20,
                n_manufacturers: int = 50) -> DataFrame:
    """Top drugs, reactions and manufacturers by distinct cases, one row per board entry."""
    data = ReportData(spark, data_dir)
    boards = [
        ("drugs", marts.drug_summary(data.drug_slim), "drugname", n_drugs),
        ("reactions", marts.reaction_summary(data.reac_slim), "pt", n_reactions),
        ("manufacturers", marts.manufacturer_summary(data.demo_slim), "canonical_mfr", n_manufacturers),
    ]
    out = None
    for board, df, key, n in boards:
        top = rank_rows(df, [F.desc("n_cases"), F.asc(key)], n, rank_col="rank").select(
            F.lit(board).alias("board"), F.col("rank").cast("int").alias("rank"),
            F.col(key).alias("name"), "n_cases")
        out = top if out is None else out.unionByName(top)
    return out


# Cleaning views over raw values.

def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw drug, ingredient, reaction and indication name with its cleaned form."""
    data = ReportData(spark, data_dir)
    sources = [("drugname", "drug", "drugname"), ("prod_ai", "drug", "prod_ai"),
               ("pt", "reac", "pt"), ("indi_pt", "indi", "indi_pt")]
    out = None
    for source, table, col in sources:
        vals = data.raw(table).select(F.lit(source).alias("source"), F.col(col).alias("value")).where(
            F.col("value").isNotNull())
        out = vals if out is None else out.unionByName(vals)
    return out.distinct().withColumn("cleaned", tx.clean_name("value"))


def canonical_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw sender spelling (NULL included) with its canonical company key."""
    senders = ReportData(spark, data_dir).raw("demo").select("mfr_sndr").distinct()
    return senders.withColumn("canonical_mfr", tx.canonical_manufacturer("mfr_sndr"))


def quarter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw quarter label of the seven tables with its validated form."""
    data = ReportData(spark, data_dir)
    out = None
    for t in REPORT_TABLES:
        q = data.raw(t).select("quarter")
        out = q if out is None else out.union(q)
    return out.distinct().withColumn("year_q", tx.quarter_label("quarter"))


def lenient_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct numeric-looking text of ages, versions, weights and doses read leniently."""
    data = ReportData(spark, data_dir)
    sources = [("age", "demo"), ("caseversion", "demo"), ("wt", "demo"), ("dose_amt", "drug")]
    out = None
    for col, table in sources:
        vals = data.raw(table).select(F.lit(col).alias("column"), F.col(col).alias("value")).where(
            F.col("value").isNotNull())
        out = vals if out is None else out.unionByName(vals)
    num = tx.lenient_number("value")
    return out.distinct().select("column", "value", num.alias("number"), tx.truncate_whole(num).alias("whole"))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable labels of the role and outcome codes present in the data."""
    data = ReportData(spark, data_dir)
    roles = data.raw("drug").select(F.lit("role").alias("kind"), F.upper(tx.strip("role_cod")).alias("code"))
    outcomes = data.raw("outc").select(F.lit("outcome").alias("kind"), F.upper(tx.strip("outc_cod")).alias("code"))
    codes = roles.unionByName(outcomes).where(tx.not_blank("code")).distinct()
    label = F.when(F.col("kind") == "role", tx.role_label("code")).otherwise(tx.outcome_label("code"))
    return codes.withColumn("label", label)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: all rows, distinct whole rows and the surplus of exact repeats."""
    data = ReportData(spark, data_dir)
    out = None
    for t in REPORT_TABLES:
        df = data.raw(t)
        # Count copies per distinct row once; rows and distinct rows both follow from it.
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        stats = per_row.agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")).select(
            F.lit(t).alias("table_name"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.col("n_distinct").cast("bigint").alias("n_distinct"))
        out = stats if out is None else out.unionByName(stats)
    return out.withColumn("surplus", F.col("n_rows") - F.col("n_distinct"))


def case_outcome_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current case's distinct outcome codes, sorted and joined with ', '."""
    from vigilo.operators.listings import outcome_lists
    return outcome_lists(ReportData(spark, data_dir).outc_slim)


def curation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per raw table before and after curation."""
    data = ReportData(spark, data_dir)
    before = {t: data.raw(t) for t in REPORT_TABLES}
    return curate.row_count_log(before, data.all_current())


def postings_drug_bucketed(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Drug posting lists split into id-hash buckets, so no single value holds a hot drug's ids."""
    from vigilo.operators import marts as mt
    return mt.bucketed_postings(ReportData(spark, data_dir).drug_slim.where(tx.not_blank("drugname")),
                                "drugname", buckets)


def posting_slices(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Every posting index in id-hash slices, for keys that hold a large share of all cases."""
    data = ReportData(spark, data_dir)
    return marts.posting_slices(data.demo_slim, data.drug_slim, data.reac_slim, buckets)


def posting_bitmaps(spark: SparkSession, data_dir: str, least_cases: int = bitmaps.LEAST_CASES) -> DataFrame:
    """All posting indexes of frequent keys as bitmaps, which intersect without joining ids."""
    data = ReportData(spark, data_dir)
    demo = share(data.demo_slim)
    return bitmaps.posting_bitmaps(bitmaps.number_cases(demo), demo, share(data.drug_slim), share(data.reac_slim), least_cases)
