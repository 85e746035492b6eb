"""Incremental upkeep of the stored marts when a quarter is delivered.

Only cases that the delivery can have changed are worked on. Their rows leave the slim marts
and come back as they are now; the differences between the two are then applied to everything
counted from these rows: summaries, facts, posting lists, dictionaries and headline
numbers. All other rows are neither shuffled nor written.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.functions import text as tx
from vigilo.operators import curate, marts, slim
from vigilo.plans import mart_build
from vigilo.plans.upsert import fingerprint
from vigilo.session import share
from vigilo.sources import layers, store
from vigilo.sources.raw import CHILD_TABLES, REPORT_TABLES
from vigilo.sources.tables import ReportData

#: The winning version of every case, kept beside the marts to tell which cases a delivery changes.
CASE_VERSIONS = "case_versions"
_CASE = ["caseid", "primaryid", "quarter", "version"]

REPORT_SCHEMA = T.StructType([T.StructField("mart", T.StringType())] + [
    T.StructField(c, T.LongType()) for c in ("rows_before", "rows_removed", "rows_added", "rows_after")])


@dataclass(frozen=True)
class Change:
    """How one mart changes: rows with ``keys`` as in ``old`` give way to ``new``."""

    keys: list[str]
    old: DataFrame
    new: DataFrame


def store_marts(spark: SparkSession, raw: dict[str, DataFrame], target: str) -> None:
    """Build the marts missing under ``target`` from raw tables, and the case versions with them."""
    data = ReportData(spark, target, raw)
    mart_build.build(spark, data, target)
    if store.latest_complete(spark, f"{target}/{CASE_VERSIONS}") is None:
        store.write_version(data.winners.select(*_CASE), f"{target}/{CASE_VERSIONS}")


def apply_quarter(spark: SparkSession, raw: dict[str, DataFrame], quarter: str, target: str) -> DataFrame:
    """Bring the marts under ``target`` up to date with the rows that ``raw`` has of ``quarter``.

    ``raw`` holds the rows of all quarters, of which only those of changed cases are used. The
    marts end as a full build from ``raw`` would leave them. Returns, per mart, its rows before and
    after and how many of them went and came. If the newest change was the same delivery,
    nothing is written. A quarter delivered again with other content replaces what it brought before.
    """
    delivery = {t: df.where(tx.quarter_label("quarter") == quarter) for t, df in raw.items()}
    content = fingerprint(delivery)
    before = {m: layers.read(spark, target, m) for m in mart_build.MART_NAMES}
    counts = {m: df.count() for m, df in before.items()}
    if layers.latest_change(spark, target) == {"quarter": quarter, "content": content}:
        return spark.createDataFrame([(m, n, 0, 0, n) for m, n in counts.items()], REPORT_SCHEMA)

    change = store.new_version()
    cases, changes = _changes(spark, raw, delivery, quarter, before, target)
    report = []
    for mart in mart_build.MART_NAMES:
        work = changes[mart]
        old, new = share(work.old), share(work.new)
        removed, added = _difference(old, new)
        if removed or added:
            layers.write_layer(target, mart, change, work.keys, old, new)
        report.append((mart, counts[mart], removed, added, counts[mart] - removed + added))
    layers.write_layer(target, CASE_VERSIONS, change, cases.keys, cases.old, cases.new)
    layers.commit(spark, target, change, quarter=quarter, content=content)
    for table in (*mart_build.MART_NAMES, CASE_VERSIONS):
        layers.fold(spark, target, table, ["year_q"] if table in mart_build.PARTITIONED else None, layers.MOST_LAYERS)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _difference(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """How many rows went and came, a repeated row counting each time."""
    signed = old.withColumn("_sign", F.lit(-1)).unionByName(new.withColumn("_sign", F.lit(1)))
    net = signed.groupBy(*old.columns).agg(F.sum("_sign").alias("n"))
    row = net.agg(F.coalesce(F.sum(F.greatest(-F.col("n"), F.lit(0))), F.lit(0)),
                  F.coalesce(F.sum(F.greatest("n", F.lit(0))), F.lit(0))).first()
    return int(row[0]), int(row[1])


def _changes(spark: SparkSession, raw: dict[str, DataFrame], delivery: dict[str, DataFrame], quarter: str,
             before: dict[str, DataFrame], target: str) -> tuple[Change, dict[str, Change]]:
    """The change of the case versions and of every mart."""
    versions = layers.read(spark, target, CASE_VERSIONS)
    cases, ids = _touched(raw, delivery, quarter, before, versions)
    now = {t: df.join(ids, "primaryid", "left_semi") for t, df in raw.items() if t != "demo"}
    of_cases = _same_case(raw["demo"], cases.new.select("caseid", "primaryid").distinct())
    demo = curate.latest_case_versions(of_cases, cases.new).join(ids, "primaryid", "left_semi")
    live = {t: curate.prune_children(df, cases.new) for t, df in now.items()}
    slims = {"demo_slim": slim.demo_slim(demo), "drug_slim": slim.drug_slim(live["drug"]),
             "reac_slim": slim.reac_slim(live["reac"]), "outc_slim": slim.outc_slim(live["outc"]),
             "rpsr_slim": slim.rpsr_slim(live["rpsr"]), "indi_slim": slim.indi_slim(live["indi"])}
    rows = {name: Change(["primaryid"], share(before[name].join(ids, "primaryid", "left_semi")), share(new))
            for name, new in slims.items()}
    out = dict(rows)
    out["dose_buckets"] = Change(["primaryid"], slim.dose_buckets(rows["drug_slim"].old), slim.dose_buckets(rows["drug_slim"].new))
    counted = {
        "drug_summary": ("drug_slim", ["drugname"]), "fact_drug_quarter": ("drug_slim", ["drugname", "year_q"]),
        "reaction_summary": ("reac_slim", ["pt"]), "fact_reaction_quarter": ("reac_slim", ["pt", "year_q"]),
        "manufacturer_summary": ("demo_slim", ["canonical_mfr"]),
        "fact_manufacturer_quarter": ("demo_slim", ["canonical_mfr", "year_q"]),
        "manufacturer_dictionary": ("demo_slim", ["mfr_sndr", "canonical_mfr"]),
    }
    for name, (source, keys) in counted.items():
        out[name] = _recount(before[name], rows[source], keys)
    listed = {"postings_quarter": ("demo_slim", "year_q", marts.quarter_cases), "postings_drug": ("drug_slim", "drugname", marts.drug_cases),
              "postings_drug_role": ("drug_slim", "drug_role_key", marts.drug_role_cases),
              "postings_reaction": ("reac_slim", "pt", marts.reaction_cases),
              "postings_manufacturer": ("demo_slim", "canonical_mfr", marts.manufacturer_cases)}
    for name, (source, key, pairs) in listed.items():
        out[name] = _relist(before[name], key, pairs(rows[source].old), pairs(rows[source].new))
    out["drug_dictionary"] = _redefine(before, rows["drug_slim"], ids)
    out["kpi_snapshot"] = _headline(before, rows, out)
    return cases, out


def _touched(raw: dict[str, DataFrame], delivery: dict[str, DataFrame], quarter: str, before: dict[str, DataFrame],
             versions: DataFrame) -> tuple[Change, DataFrame]:
    """The versions of every case that may change, and the ids whose rows are worked out anew.

    These are the ids that such a case had or has now, those that the delivery has rows of, and
    those that have rows of the quarter from an earlier delivery.
    """
    of_quarter = versions.where(tx.quarter_label("quarter") == quarter)
    named = share(delivery["demo"].select("caseid", "primaryid").union(of_quarter.select("caseid", "primaryid")).distinct())
    old = _same_case(versions, named)
    new = curate.winning_versions(_same_case(raw["demo"], named))
    slims = [m for m in mart_build.PARTITIONED if m.endswith("_slim")]
    ids = [old, new, *[delivery[t] for t in CHILD_TABLES], *[before[m].where(F.col("year_q") == quarter) for m in slims]]
    ids = share(reduce(DataFrame.union, [df.select("primaryid") for df in ids]).where("primaryid IS NOT NULL").distinct())
    # An id can stand for several cases; those that share one with a changed case are decided again too.
    sharing = versions.join(ids, "primaryid", "left_semi").select("caseid", "primaryid")
    wider = share(named.union(sharing).distinct())
    old, new = share(_same_case(versions, wider)), share(curate.winning_versions(_same_case(raw["demo"], wider)))
    return Change(_CASE, old, new.select(*_CASE)), ids


def _same_case(demo: DataFrame, named: DataFrame) -> DataFrame:
    """Rows of the named cases; a row without a case id is a case of its own, known by its primaryid."""
    known = demo.join(named.where("caseid IS NOT NULL").select("caseid").distinct(), "caseid", "left_semi")
    loose = demo.where("caseid IS NULL").join(
        named.where("caseid IS NULL").select("primaryid").distinct(), "primaryid", "left_semi")
    return known.select(*demo.columns).unionByName(loose.select(*demo.columns))


def _recount(mart: DataFrame, rows: Change, keys: list[str]) -> Change:
    """Add the difference in distinct cases to the counts of the keys concerned."""
    named = tx.not_blank(keys[0])
    if "year_q" in keys:
        named &= F.col("year_q") != ""
    signed = [df.where(named).select(*keys, "primaryid").distinct().withColumn("step", F.lit(step))
              for df, step in ((rows.old, -1), (rows.new, 1))]
    steps = share(signed[0].union(signed[1]).groupBy(*keys).agg(F.sum("step").alias("step")).where("step != 0"))
    old = share(mart.join(steps, keys, "left_semi").select(*mart.columns))
    new = (steps.join(old, keys, "left").withColumn("n_cases", F.coalesce("n_cases", F.lit(0)) + F.col("step"))
           .where("n_cases > 0").select(*mart.columns))
    return Change(keys, old, new)


def _relist(mart: DataFrame, key: str, old_pairs: DataFrame, new_pairs: DataFrame) -> Change:
    """Take ids out of and put them into the lists of the keys concerned."""
    signed = old_pairs.withColumn("step", F.lit(-1)).union(new_pairs.withColumn("step", F.lit(1)))
    moved = signed.groupBy(key, "primaryid").agg(F.sum("step").alias("step")).where("step != 0")
    lists = share(moved.groupBy(key).agg(
        F.collect_list(F.when(F.col("step") < 0, F.col("primaryid"))).alias("gone"),
        F.collect_list(F.when(F.col("step") > 0, F.col("primaryid"))).alias("came")))
    old = share(mart.join(lists, key, "left_semi").select(*mart.columns))
    kept = F.array_except(F.coalesce("primaryids", F.array().cast("array<string>")), "gone")
    new = (lists.join(old, key, "left").withColumn("primaryids", F.array_sort(F.concat(kept, "came")))
           .withColumn("n_cases", F.size("primaryids").cast("long")).where("n_cases > 0").select(*mart.columns))
    return Change([key], old, new)


def _redefine(before: dict[str, DataFrame], drugs: Change, ids: DataFrame) -> Change:
    """Names that the changed rows alone had leave the dictionary; names new to it come in."""
    names = before["drug_dictionary"].columns

    def same(a: DataFrame, b: DataFrame, how: str) -> DataFrame:
        return a.alias("a").join(b.alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in names], how)

    was, now = marts.drug_dictionary(drugs.old).select(*names), marts.drug_dictionary(drugs.new).select(*names)
    unsure = share(same(was, now, "left_anti"))
    elsewhere = before["drug_slim"].join(ids, "primaryid", "left_anti").select(*names)
    return Change(names, same(unsure, same(elsewhere, unsure, "left_semi"), "left_anti"),
                  same(now, before["drug_dictionary"], "left_anti"))


def _headline(before: dict[str, DataFrame], rows: dict[str, Change], marts_now: dict[str, Change]) -> Change:
    """The one row of headline numbers, from differences and from the marts already changed."""
    mart = before["kpi_snapshot"]

    def cases(side: str) -> DataFrame:
        return getattr(rows["demo_slim"], side).select("primaryid").distinct()

    def deaths(side: str) -> DataFrame:
        died = getattr(rows["outc_slim"], side).where("outc_cod = 'DE'").select("primaryid").distinct()
        return died.join(cases(side), "primaryid", "left_semi")

    def step(count) -> int:
        return count("new").count() - count("old").count()

    def size_step(name: str) -> int:
        return marts_now[name].new.count() - marts_now[name].old.count()

    quarters = before["postings_quarter"].select("year_q").join(marts_now["postings_quarter"].old, "year_q", "left_anti").union(
        marts_now["postings_quarter"].new.select("year_q"))
    ends = quarters.agg(F.min("year_q").alias("first"), F.max("year_q").alias("last")).first()
    new = mart.select(
        (F.col("cases") + step(cases)).alias("cases"), F.lit(ends["first"]).alias("quarter_min"),
        F.lit(ends["last"]).alias("quarter_max"), (F.col("deaths") + step(deaths)).alias("deaths"),
        (F.col("unique_drugs") + size_step("drug_summary")).alias("unique_drugs"),
        (F.col("unique_reactions") + size_step("reaction_summary")).alias("unique_reactions"))
    return Change(mart.columns, mart, new.select(*[F.col(c).cast(mart.schema[c].dataType).alias(c) for c in mart.columns]))
