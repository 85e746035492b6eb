"""Measures over cohorts: distinct-case counts, rankings, KPIs and distributions.

The measure is always ``n_cases`` = distinct ``primaryid``; it is not additive across
drugs, reactions or outcomes. Every function takes an optional ``by`` list (for example
``["request_id"]``) so one plan answers many searches at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions import text as tx


def count_cases(df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Distinct cases per key. Spark plans this as (keys, primaryid) de-duplication then a
    count, both with map-side partial aggregation, so a hot key is never one big group."""
    return df.groupBy(*by, *keys).agg(F.countDistinct("primaryid").alias("n_cases"))


def rank_rows(df: DataFrame, order: Sequence[Column], limit: int | Column | None, by: Sequence[str] = (),
              rank_col: str | None = None) -> DataFrame:
    """Keep the first ``limit`` rows in ``order`` (per ``by`` group), optionally numbering them.

    Without groups the limit is applied first (a distributed top-k), so only the kept rows
    meet the single-partition window that numbers them.
    """
    if not by and not isinstance(limit, Column):
        out = df.orderBy(*order)
        if limit is not None:
            out = out.limit(limit)
        if rank_col is None:
            return out
        return out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(w))
    if limit is not None:
        out = out.where(F.col("_rn") <= (limit if isinstance(limit, Column) else F.lit(limit)))
    if rank_col:
        return out.withColumnRenamed("_rn", rank_col)
    return out.drop("_rn")


def top_counts(df: DataFrame, key: str, top_n: int | Column | None, by: Sequence[str] = (),
               alias: str | None = None, rank_col: str | None = None) -> DataFrame:
    """The core ranking: distinct cases per trimmed, non-blank value, most first, ties by value.

    Only the top ``top_n`` rows come back (per ``by`` group when given).
    """
    name = alias or key
    vals = df.where(tx.not_blank(key)).select(*by, "primaryid", tx.strip(key).alias(name))
    counted = count_cases(vals, [name], by)
    out = rank_rows(counted, [F.desc("n_cases"), F.asc(name)], top_n, by, rank_col)
    cols = [*by] + ([rank_col] if rank_col else []) + [name, "n_cases"]
    return out.select(*cols)


def case_flags(outc_slim: DataFrame) -> DataFrame:
    """Per case: death, hospitalisation and life-threatening flags from its outcome rows.

    Reducing outcomes to case grain before joining keeps the later join one-to-one.
    """
    code = F.col("outc_cod")
    return outc_slim.groupBy("primaryid").agg(
        F.max((code == "DE").cast("int")).alias("is_death"),
        F.max((code == "HO").cast("int")).alias("is_hosp"),
        F.max((code == "LT").cast("int")).alias("is_lt"),
        F.lit(1).alias("is_serious"),
    )


def _pct(x: Column, n: Column) -> Column:
    return F.coalesce(F.try_divide(x.cast("double"), n.cast("double")) * F.lit(100.0), F.lit(0.0))


def outcome_kpis(cohort: DataFrame, outc_slim: DataFrame, by: Sequence[str] = (),
                 extra_rates: bool = False) -> DataFrame:
    """Cases, deaths, hospitalisations, life-threatening and serious counts, with rates.

    An empty cohort gives one row of zeros (when ``by`` is empty).
    """
    flags = case_flags(outc_slim.join(cohort.select("primaryid").distinct(), "primaryid", "left_semi"))
    joined = cohort.select(*by, "primaryid").distinct().join(flags, "primaryid", "left")
    return kpis_of_flags(joined.withColumn("n_cases", F.lit(1)), by, extra_rates)


#: The columns of ``case_flags``.
FLAGS = ("is_death", "is_hosp", "is_lt", "is_serious")


def kpis_of_flags(flagged: DataFrame, by: Sequence[str] = (), extra_rates: bool = False) -> DataFrame:
    """The numbers of ``outcome_kpis`` from rows that each stand for ``n_cases`` cases with equal flags."""
    def total(of: Column) -> Column:
        return F.coalesce(F.sum(of), F.lit(0)).cast("bigint")

    n = F.col("n_cases")
    names = ("deaths", "hospitalisations", "life_threatening", "serious")
    agg = flagged.groupBy(*by).agg(total(n).alias("cases"), *[total(n * F.col(f)).alias(c) for f, c in zip(FLAGS, names)])
    cols = [*by, "cases", "deaths", "hospitalisations", "life_threatening", "serious",
            _pct(F.col("deaths"), F.col("cases")).alias("death_pct"),
            _pct(F.col("serious"), F.col("cases")).alias("serious_pct")]
    if extra_rates:
        cols += [_pct(F.col("hospitalisations"), F.col("cases")).alias("hosp_pct"),
                 _pct(F.col("life_threatening"), F.col("cases")).alias("lt_pct")]
    return agg.select(*cols)


def cohort_trend(cohort: DataFrame, demo_slim: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cohort cases per valid quarter, ascending; empty quarters are absent."""
    rows = demo_slim.select("primaryid", "year_q").where(F.col("year_q") != "").join(
        cohort.select(*by, "primaryid").distinct(), "primaryid")
    return count_cases(rows, ["year_q"], by).orderBy(*by, "year_q")


def sex_distribution(cohort: DataFrame, demo_slim: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cohort cases per trimmed sex value; blank and NULL form the '' group; no limit."""
    rows = demo_slim.join(cohort.select(*by, "primaryid").distinct(), "primaryid").select(
        *by, "primaryid", F.coalesce(tx.strip("sex"), F.lit("")).alias("sex"))
    return count_cases(rows, ["sex"], by).orderBy(*by, F.desc("n_cases"), "sex")


# Age bands with inclusive upper bounds; ages above the last bound fall in '66+'.
AGE_BANDS = (("0-17", 17.0), ("18-35", 35.0), ("36-50", 50.0), ("51-65", 65.0))


def age_group(age: Column) -> Column:
    expr = None
    for label, upper in AGE_BANDS:
        expr = F.when(age <= upper, label) if expr is None else expr.when(age <= upper, label)
    return F.when(age.isNull() | (age < 0), F.lit(None)).otherwise(expr.otherwise("66+"))


def age_distribution(cohort: DataFrame, demo_slim: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cohort cases per age band; unknown or negative ages drop out; no empty bands."""
    rows = demo_slim.join(cohort.select(*by, "primaryid").distinct(), "primaryid").select(
        *by, "primaryid", age_group(F.col("age")).alias("age_group")).where(F.col("age_group").isNotNull())
    return count_cases(rows, ["age_group"], by).orderBy(*by, "age_group")


def dose_label(amt: Column | str = "dose_amt", unit: Column | str = "dose_unit") -> Column:
    """'amount unit' label; a blank amount reads 'Not reported', a blank unit is left off."""
    a = F.when(tx.is_blank(amt), F.lit("Not reported")).otherwise(tx.strip(amt))
    return F.when(tx.is_blank(unit), a).otherwise(F.concat(a, F.lit(" "), tx.strip(unit)))


def category_share(counts: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Each category's share of the summed counts, after dropping blank and placeholder labels."""
    kept = counts.where(~tx.is_placeholder(key))
    # One row per category (a handful of codes per cohort), so the window stays tiny.
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    total = F.sum("n_cases").over(w)
    return kept.withColumn("share_pct", F.col("n_cases").cast("double") / total.cast("double") * F.lit(100.0))
