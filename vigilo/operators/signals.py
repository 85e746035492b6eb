"""Movers between the last two quarters, disproportionality screening and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions import text as tx
from vigilo.session import share


def last_two_quarters(fact: DataFrame) -> DataFrame:
    """(year_q, pos) of the two largest quarters in a fact; pos 1 is the last.

    The input is the distinct quarter list (a few values per year), so the global
    ordering runs over a bounded, tiny set.
    """
    qs = fact.select("year_q").distinct()
    return qs.withColumn("pos", F.row_number().over(Window.orderBy(F.desc("year_q")))).where(F.col("pos") <= 2)


def quarter_movers(fact: DataFrame, key: str) -> DataFrame:
    """Per key present in either of the last two quarters: n_prev, n_last and delta.

    No rows when the fact has fewer than two quarters.
    """
    last2 = last_two_quarters(fact)
    # Two rows at most: a proven bound, so broadcasting them is safe at any scale.
    j = fact.join(F.broadcast(last2), "year_q")
    per_key = j.groupBy(key).agg(
        F.coalesce(F.sum(F.when(F.col("pos") == 2, F.col("n_cases"))), F.lit(0)).cast("bigint").alias("n_prev"),
        F.coalesce(F.sum(F.when(F.col("pos") == 1, F.col("n_cases"))), F.lit(0)).cast("bigint").alias("n_last"))
    has_two = last2.where(F.col("pos") == 2).select(F.lit(1).alias("_k"))
    per_key = per_key.withColumn("_k", F.lit(1)).join(F.broadcast(has_two), "_k", "left_semi").drop("_k")
    return per_key.withColumn("delta", F.col("n_last") - F.col("n_prev"))


def trending(fact: DataFrame, key: str, top_n: int = 10) -> DataFrame:
    """Top keys by rise in cases between the last two quarters present (ties by key)."""
    return (quarter_movers(fact, key).orderBy(F.desc("delta"), F.asc(key)).limit(top_n)
            .select(key, "delta"))


def percent_movers(fact: DataFrame, key: str, top_n: int = 10) -> DataFrame:
    """Movers with counts and percent change against the earlier quarter."""
    m = quarter_movers(fact, key).withColumn(
        "pct_change", F.try_divide(F.col("delta").cast("double"), F.col("n_prev").cast("double")) * F.lit(100.0))
    return m.orderBy(F.desc("delta"), F.asc(key)).limit(top_n).select(key, "n_prev", "n_last", "delta", "pct_change")


def _named_pairs(drug_slim: DataFrame, reac_slim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (case, drug) and (case, reaction) of the cases that have both."""
    drugs = share(drug_slim.where(tx.not_blank("drugname")).select("primaryid", "drugname").distinct())
    reacs = share(reac_slim.where(tx.not_blank("pt")).select("primaryid", "pt").distinct())
    return drugs.join(reacs, "primaryid", "left_semi"), reacs.join(drugs, "primaryid", "left_semi")


def _screened(counts: DataFrame, min_a: int) -> DataFrame:
    """Add the two-by-two table, both measures and ``signal`` to a, n_drug, n_reac and n_all cases."""
    a, n = F.col("a"), F.col("n_all").cast("double")
    t = counts.withColumns({
        "a": a.cast("bigint"), "b": (F.col("n_drug") - a).cast("bigint"), "c": (F.col("n_reac") - a).cast("bigint"),
        "d": (F.col("n_all") - F.col("n_drug") - F.col("n_reac") + a).cast("bigint")})
    ad, bd, cd, dd = (F.col(x).cast("double") for x in "abcd")
    prr = F.when(cd == 0, F.lit(None)).otherwise((ad / (ad + bd)) / (cd / (cd + dd)))
    denom = (ad + bd) * (cd + dd) * (ad + cd) * (bd + dd)
    chi2 = F.when(denom == 0, F.lit(None)).otherwise(n * F.pow(F.abs(ad * dd - bd * cd) - n / 2.0, 2) / denom)
    signal = F.coalesce((F.col("a") >= min_a) & (F.col("prr") >= 2.0) & (F.col("chi2") >= 4.0), F.lit(False))
    return t.withColumns({"prr": prr, "chi2": chi2}).withColumn("signal", signal)


def disproportionality(drug_slim: DataFrame, reac_slim: DataFrame, min_a: int = 3) -> DataFrame:
    """Proportional reporting ratio and chi-square per (drug, reaction) pair with a >= min_a.

    Counts use only cases with at least one named drug and one named reaction. Names with
    fewer than ``min_a`` cases are left out before pairing. The pair table is distinct
    (case, drug, reaction), so a pair count is a plain count with map-side partial aggregation.
    """
    drugs, reacs = _named_pairs(drug_slim, reac_slim)
    n = drugs.agg(F.count_distinct("primaryid").alias("n_all"))
    drug_n = drugs.groupBy("drugname").agg(F.count(F.lit(1)).alias("n_drug")).where(F.col("n_drug") >= min_a)
    reac_n = reacs.groupBy("pt").agg(F.count(F.lit(1)).alias("n_reac")).where(F.col("n_reac") >= min_a)
    pairs = (drugs.join(drug_n, "drugname", "left_semi").join(reacs.join(reac_n, "pt", "left_semi"), "primaryid")
             .groupBy("drugname", "pt").agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= min_a))
    counted = pairs.join(drug_n, "drugname").join(reac_n, "pt").join(F.broadcast(n))  # n is one row
    return _screened(counted, min_a).select("drugname", "pt", "a", "b", "c", "d", "prr", "chi2", "signal")


def signal_onset(demo_slim: DataFrame, drug_slim: DataFrame, reac_slim: DataFrame, min_a: int = 3) -> DataFrame:
    """The first quarter in which each (drug, reaction) pair is a signal in the data up to then.

    Cases are counted once per quarter, and running sums give the two-by-two table of every
    later quarter, so the data are read once however many quarters there are. Columns: drugname,
    pt, first_quarter, a, prr and chi2 at that quarter, and whether the last quarter still has
    the signal. Cases without a valid quarter do not count.
    """
    known = share(demo_slim.where(F.col("year_q") != "").select("primaryid", "year_q"))
    quarters = known.select("year_q").distinct()
    # One row for every calendar quarter in the data, numbered in order.
    numbered = share(quarters.select("year_q", F.row_number().over(Window.orderBy("year_q")).alias("q"),
                                     F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("last_q")))
    filed = known.groupBy("primaryid").agg(F.min("year_q").alias("year_q")).join(F.broadcast(numbered), "year_q")
    drugs, reacs = (share(rows.join(filed, "primaryid")) for rows in _named_pairs(drug_slim, reac_slim))

    def running(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        """Cases of each key up to every quarter from its first one on."""
        so_far = Window.partitionBy(*keys).orderBy("q")
        steps = (rows.groupBy(*keys, "q", "last_q").agg(F.count(F.lit(1)).alias("n"))
                 .withColumns({name: F.sum("n").over(so_far), "until": F.lead("q").over(so_far) - 1}))
        if name == "a":
            steps = steps.where(F.col("a") >= min_a)
        return steps.select(*keys, name, F.explode(F.sequence("q", F.coalesce("until", "last_q"))).alias("q"))

    n_all = running(drugs.select("primaryid", "q", "last_q").distinct(), [], "n_all")
    counted = (running(drugs.join(reacs.select("primaryid", "pt"), "primaryid"), ["drugname", "pt"], "a")
               .join(running(drugs, ["drugname"], "n_drug"), ["drugname", "q"])
               .join(running(reacs, ["pt"], "n_reac"), ["pt", "q"])
               .join(F.broadcast(n_all), "q"))  # one row a quarter
    at_first = F.min(F.when(F.col("signal"), F.struct("q", "a", "prr", "chi2")))
    found = (_screened(counted, min_a).groupBy("drugname", "pt")
             .agg(at_first.alias("first"), F.max_by("signal", "q").alias("still_signal")).where("first IS NOT NULL"))
    return (found.join(F.broadcast(numbered), F.col("first.q") == F.col("q"))
            .select("drugname", "pt", F.col("year_q").alias("first_quarter"), "first.a", "first.prr", "first.chi2", "still_signal"))


def drug_interactions(drug_slim: DataFrame, reac_slim: DataFrame, min_cases: int = 3) -> DataFrame:
    """Reactions reported more often with two ingredients together than with either one alone.

    A triple of two ingredients and a reaction can only have ``min_cases`` cases if each of its
    parts has, so ingredients, reactions and pairs with fewer are dropped before they
    are combined further. One row per triple with enough cases: ingredient_a < ingredient_b, pt,
    n_both (cases with both ingredients), n_cases (those of them with the reaction), the shares
    of cases with the reaction among those with both, only the first and only the second
    (null if there are none), and ``interaction``.
    """
    named = share(drug_slim.where(F.col("prod_ai_norm") != "").select("primaryid", F.col("prod_ai_norm").alias("ai")).distinct())
    reacs = share(reac_slim.where(tx.not_blank("pt")).select("primaryid", "pt").distinct())
    drugs, reacs = named.join(reacs, "primaryid", "left_semi"), reacs.join(named, "primaryid", "left_semi")

    def frequent(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) >= min_cases)

    one = share(frequent(drugs, ["ai"], "n"))
    drugs = drugs.join(one, "ai", "left_semi")
    reacs = share(reacs.join(frequent(reacs, ["pt"], "n"), "pt", "left_semi"))
    with_reaction = share(frequent(drugs.join(reacs, "primaryid"), ["ai", "pt"], "n_pt"))
    left, right = (drugs.withColumnRenamed("ai", f"ingredient_{x}") for x in "ab")
    together = left.join(right, "primaryid").where("ingredient_a < ingredient_b")
    pair = ["ingredient_a", "ingredient_b"]
    both = share(frequent(together, pair, "n_both"))
    triples = frequent(together.join(both, pair, "left_semi").join(reacs, "primaryid"), [*pair, "pt"], "n_cases").join(both, pair)
    for x in "ab":
        side = f"ingredient_{x}"
        triples = (triples.join(one.select(F.col("ai").alias(side), F.col("n").alias(f"n_{x}")), side)
                   .join(with_reaction.select(F.col("ai").alias(side), "pt", F.col("n_pt").alias(f"n_{x}_pt")), [side, "pt"])
                   .withColumn(f"rate_{x}", F.try_divide((F.col(f"n_{x}_pt") - F.col("n_cases")).cast("double"),
                                                         (F.col(f"n_{x}") - F.col("n_both")).cast("double"))))
    alone = F.greatest(F.coalesce("rate_a", F.lit(0.0)), F.coalesce("rate_b", F.lit(0.0)))
    return triples.withColumn("rate_both", F.col("n_cases") / F.col("n_both")).select(
        *pair, "pt", "n_both", "n_cases", "rate_both", "rate_a", "rate_b", (F.col("rate_both") > alone).alias("interaction"))


def time_to_onset(current_demo: DataFrame, drug: DataFrame, therapy: DataFrame, reac_slim: DataFrame) -> DataFrame:
    """Quartiles of the days from the start of therapy with a primary suspect drug to each reaction.

    A case's therapy with a drug starts at the earliest valid start date of its records; its
    event is the earliest valid event date. Partial dates are ignored, and events before the
    start are left out. Columns: drugname, pt, n_cases, q1, median, q3. The quartiles are exact:
    Spark keeps how often each number of days occurs, not the single cases.
    """
    suspects = drug.where(F.upper(tx.strip("role_cod")) == "PS").select(
        "primaryid", tx.strip("drug_seq").alias("seq"), tx.clean_name("drugname").alias("drugname")).where(tx.not_blank("drugname"))
    started = therapy.select("primaryid", tx.strip("dsg_drug_seq").alias("seq"), tx.full_date("start_dt").alias("start")).where("start IS NOT NULL")
    starts = suspects.distinct().join(started.distinct(), ["primaryid", "seq"]).groupBy("primaryid", "drugname").agg(F.min("start").alias("start"))
    events = (current_demo.select("primaryid", tx.full_date("event_dt").alias("event")).where("event IS NOT NULL")
              .groupBy("primaryid").agg(F.min("event").alias("event")))
    onset = (starts.join(events, "primaryid").withColumn("days", F.date_diff("event", "start")).where("days >= 0")
             .join(reac_slim.where(tx.not_blank("pt")).select("primaryid", "pt").distinct(), "primaryid"))
    quartiles = F.percentile("days", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (onset.groupBy("drugname", "pt").agg(F.count(F.lit(1)).alias("n_cases"), quartiles.alias("q"))
            .select("drugname", "pt", "n_cases", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))


def approx_case_counts(drug_slim: DataFrame, log_size: int = 14) -> DataFrame:
    """Sketch-based estimate of distinct cases per drug name: one pass, no id shuffle.

    A sketch of 2^log_size cells counts small sets exactly, and errs by about 1 % on large ones.
    """
    sketch = F.hll_sketch_agg("primaryid", F.lit(log_size))
    return (drug_slim.where(tx.not_blank("drugname")).groupBy("drugname")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("n_cases_est")))


def approx_age_quartiles(drug_slim: DataFrame, demo_slim: DataFrame, top: DataFrame,
                         accuracy: int = 10000) -> DataFrame:
    """Age quartiles (rank error about 1/accuracy) of the cases of each drug in ``top``."""
    ages = demo_slim.where(F.col("age").isNotNull() & (F.col("age") >= 0)).select("primaryid", "age")
    # ``top`` is a fixed-size leaderboard (20 names), so broadcasting it is bounded.
    ids = (drug_slim.select("drugname", "primaryid").join(F.broadcast(top.select("drugname")), "drugname")
           .distinct().join(ages, "primaryid"))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    out = ids.groupBy("drugname").agg(F.count(F.lit(1)).alias("n_with_age"), q.alias("q"))
    out = top.select("drugname").join(out, "drugname", "left")
    return out.select("drugname", F.coalesce("n_with_age", F.lit(0)).cast("bigint").alias("n_with_age"),
                      F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
