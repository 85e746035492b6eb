"""Case-version curation: keep the latest version of every case and prune the rest.

A case (``caseid``) is reported in versions, each with its own ``primaryid``. Only the
winning version of each case stays current; child rows of retired versions go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.functions import text as tx

# Child tables whose exact duplicate rows are removed after pruning.
DEDUP_CHILDREN = ("drug", "ther", "indi")


def with_version(demo: DataFrame) -> DataFrame:
    """Add ``version``: caseversion read as a decimal and truncated, junk and NULL as 0."""
    return demo.withColumn("version", tx.case_version("caseversion"))


def winning_versions(demo: DataFrame) -> DataFrame:
    """Per case the winning (caseid, primaryid, quarter, version).

    The winner has the highest version, then the larger quarter label, then the larger
    primaryid (text order). Only these four columns are read, and the choice is a
    ``max(struct(version, quarter, primaryid))`` aggregate with map-side partial results,
    so a case delivered many times never gathers its rows in one task. A row with a NULL
    caseid is its own case.
    """
    d = demo.select("caseid", "primaryid", "quarter", tx.case_version("caseversion").alias("version"))
    keyed = (d.where(F.col("caseid").isNotNull())
             .groupBy("caseid")
             .agg(F.max(F.struct("version", "quarter", "primaryid")).alias("w"))
             .select("caseid", "w.primaryid", "w.quarter", "w.version"))
    loose = d.where(F.col("caseid").isNull()).distinct()
    return keyed.unionByName(loose)


def winning_rows(demo: DataFrame, winners: DataFrame) -> DataFrame:
    """Demo rows (plus ``version``) that are their case's winner; repeats not yet removed."""
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"w.{c}")) for c in ("caseid", "primaryid", "quarter", "version")]
    return with_version(demo).alias("d").join(winners.alias("w"), same, "left_semi")


def latest_case_versions(demo: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Exactly one demo row per case (all columns plus ``version``).

    Rows sharing the winning (version, quarter, primaryid) but differing elsewhere are
    settled by the larger row (columns compared in table order), so the pick is
    deterministic. The largest row of a case is thus also its winner: without ``winners``,
    one aggregate finds it, and whole rows are shuffled once.
    """
    rows = with_version(demo) if winners is None else winning_rows(demo, winners)
    order = ["version", "quarter", "primaryid"]
    rest = [c for c in rows.columns if c not in order and c != "caseid"]
    keyed = (rows.where(F.col("caseid").isNotNull()).groupBy("caseid")
             .agg(F.max(F.struct(*order, *rest)).alias("r")).select("caseid", "r.*"))
    loose = rows.where(F.col("caseid").isNull()).distinct()
    return keyed.unionByName(loose).select(*rows.columns)


def prune_children(child: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of a child table whose primaryid is a current version (exact match).

    ``current`` is the winners table or the current demo table; only primaryid is used.
    """
    return child.join(current.select("primaryid"), "primaryid", "left_semi")


def current_tables(raw: dict[str, DataFrame], winners: DataFrame | None = None) -> dict[str, DataFrame]:
    """Current-version demo (with ``version``) and the six pruned child tables.

    The drug, ther and indi tables also lose exact duplicate rows. ``winners`` saves finding
    the winning versions of ``raw["demo"]`` again.
    """
    w = winners if winners is not None else winning_versions(raw["demo"])
    out = {"demo": latest_case_versions(raw["demo"])}
    for name, df in raw.items():
        if name == "demo":
            continue
        pruned = prune_children(df, w)
        out[name] = pruned.dropDuplicates() if name in DEDUP_CHILDREN else pruned
    return out


def row_count_log(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Row counts per table before and after curation, as one small DataFrame."""
    def counts(tables: dict[str, DataFrame], name: str) -> DataFrame:
        parts = [df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(t).alias("table_name"), name)
                 for t, df in tables.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return counts(before, "n_before").join(counts(after, "n_after"), "table_name")
