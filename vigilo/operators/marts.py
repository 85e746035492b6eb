"""Summary, fact, posting, dictionary and KPI marts built from the slim tables.

Blank keys (NULL or whitespace) are left out of every count, summary, fact, posting list
and vocabulary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.functions import text as tx
from vigilo.operators.measures import count_cases


def summary(df: DataFrame, key: str) -> DataFrame:
    """(key, n_cases) over all quarters and roles, non-blank keys only."""
    return count_cases(df.where(tx.not_blank(key)), [key])


def drug_summary(drug_slim: DataFrame) -> DataFrame:
    return summary(drug_slim, "drugname")


def reaction_summary(reac_slim: DataFrame) -> DataFrame:
    return summary(reac_slim, "pt")


def manufacturer_summary(demo_slim: DataFrame) -> DataFrame:
    return summary(demo_slim, "canonical_mfr")


def fact_by_quarter(df: DataFrame, key: str) -> DataFrame:
    """(key, year_q, n_cases) for non-blank keys and valid quarters."""
    return count_cases(df.where(tx.not_blank(key) & (F.col("year_q") != "")), [key, "year_q"])


def fact_drug_quarter(drug_slim: DataFrame) -> DataFrame:
    return fact_by_quarter(drug_slim, "drugname")


def fact_reaction_quarter(reac_slim: DataFrame) -> DataFrame:
    return fact_by_quarter(reac_slim, "pt")


def fact_manufacturer_quarter(demo_slim: DataFrame) -> DataFrame:
    return fact_by_quarter(demo_slim, "canonical_mfr")


def postings(pairs: DataFrame, key: str) -> DataFrame:
    """Inverted index: key -> ids sorted as text, with their number.

    ``pairs`` holds each (key, id) once, so no hot key is one group before the ids are
    gathered. The gathered array is the mart's published shape: a single value holding every
    id of a key. ``bucketed_postings`` gives the spill-friendly form.
    """
    return pairs.groupBy(key).agg(
        F.array_sort(F.collect_list("primaryid")).alias("primaryids"),
        F.count(F.lit(1)).alias("n_cases"),
    )


def bucketed_postings(df: DataFrame, key: str, buckets: int = 64) -> DataFrame:
    """Posting lists split into ``buckets`` slices per key by id hash, for very hot keys.

    Each (key, bucket) slice is sorted; a reader merges slices of one key as needed.
    """
    pairs = df.select(key, "primaryid").distinct().withColumn(
        "bucket", F.pmod(F.xxhash64("primaryid"), F.lit(buckets)))
    return pairs.groupBy(key, "bucket").agg(
        F.array_sort(F.collect_list("primaryid")).alias("primaryids"),
        F.count(F.lit(1)).alias("n_cases"),
    )


def _pairs(rows: DataFrame, key: str) -> DataFrame:
    """Distinct (key, primaryid) of the rows whose key is not blank."""
    return rows.where(tx.not_blank(key)).select(key, "primaryid").distinct()


def quarter_cases(demo_slim: DataFrame) -> DataFrame:
    return _pairs(demo_slim, "year_q")


def drug_cases(drug_slim: DataFrame) -> DataFrame:
    return _pairs(drug_slim, "drugname")


def _by_drug_and_role(drug_slim: DataFrame) -> DataFrame:
    return drug_slim.where(tx.not_blank("drugname") & tx.not_blank("role_cod")).select(
        F.concat_ws("|", "drugname", "role_cod").alias("drug_role_key"), "primaryid")


def drug_role_cases(drug_slim: DataFrame) -> DataFrame:
    return _pairs(_by_drug_and_role(drug_slim), "drug_role_key")


def reaction_cases(reac_slim: DataFrame) -> DataFrame:
    return _pairs(reac_slim, "pt")


def manufacturer_cases(demo_slim: DataFrame) -> DataFrame:
    return _pairs(demo_slim, "canonical_mfr")


def postings_quarter(demo_slim: DataFrame) -> DataFrame:
    return postings(quarter_cases(demo_slim), "year_q")


def postings_drug(drug_slim: DataFrame) -> DataFrame:
    return postings(drug_cases(drug_slim), "drugname")


def postings_drug_role(drug_slim: DataFrame) -> DataFrame:
    return postings(drug_role_cases(drug_slim), "drug_role_key")


def postings_reaction(reac_slim: DataFrame) -> DataFrame:
    return postings(reaction_cases(reac_slim), "pt")


def postings_manufacturer(demo_slim: DataFrame) -> DataFrame:
    return postings(manufacturer_cases(demo_slim), "canonical_mfr")


def posting_slices(demo_slim: DataFrame, drug_slim: DataFrame, reac_slim: DataFrame,
                   buckets: int = 64) -> DataFrame:
    """All five indexes in slices: (index, key, bucket, primaryids, n_cases).

    The same id falls into the same bucket everywhere, so cohorts are intersected bucket by
    bucket and no task ever holds all ids of a key.
    """
    indexes = {
        "quarter": (demo_slim.where(F.col("year_q") != ""), "year_q"),
        "drug": (drug_slim.where(tx.not_blank("drugname")), "drugname"),
        "drug_role": (_by_drug_and_role(drug_slim), "drug_role_key"),
        "reaction": (reac_slim.where(tx.not_blank("pt")), "pt"),
        "manufacturer": (demo_slim.where(tx.not_blank("canonical_mfr")), "canonical_mfr"),
    }
    parts = [bucketed_postings(rows, key, buckets).select(
        F.lit(name).alias("index"), F.col(key).alias("key"), "bucket", "primaryids", "n_cases")
        for name, (rows, key) in indexes.items()]
    return reduce(DataFrame.unionByName, parts)


def manufacturer_dictionary(demo_slim: DataFrame) -> DataFrame:
    """Every non-blank raw sender spelling with its canonical key and cases sent."""
    return count_cases(demo_slim.where(tx.not_blank("mfr_sndr")), ["mfr_sndr", "canonical_mfr"])


def drug_dictionary(drug_slim: DataFrame) -> DataFrame:
    """Distinct cleaned names and ingredients with their lower-case search keys."""
    return (drug_slim.where(tx.not_blank("drugname"))
            .select("drugname", "drugname_norm", "prod_ai", "prod_ai_norm").distinct())


def drug_search_terms(drug_dict: DataFrame) -> DataFrame:
    """Distinct non-empty name keys and ingredient keys: the fuzzy drug vocabulary."""
    names = drug_dict.select(F.col("drugname_norm").alias("term"))
    ais = drug_dict.select(F.col("prod_ai_norm").alias("term"))
    return names.union(ais).where(F.col("term") != "").distinct()


def reaction_vocabulary(reac_slim: DataFrame) -> DataFrame:
    """Sorted distinct non-blank reaction terms, case kept."""
    return reac_slim.where(tx.not_blank("pt")).select("pt").distinct().orderBy("pt")


def quarter_list(demo_slim: DataFrame) -> DataFrame:
    return demo_slim.where(F.col("year_q") != "").select("year_q").distinct().orderBy("year_q")


def _distinct_count(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.agg(F.countDistinct(col).alias(alias))


def kpi_snapshot(demo_slim: DataFrame, drug_slim: DataFrame, reac_slim: DataFrame,
                 outc_slim: DataFrame) -> DataFrame:
    """One unfiltered row: cases, quarter range, deaths, unique drugs and reactions.

    Each figure is its own one-row aggregate; the rows are combined on a constant key,
    so every aggregate keeps its own partial-aggregation plan.
    """
    one = F.lit(1).alias("k")
    cases = demo_slim.agg(
        F.countDistinct("primaryid").alias("cases"),
        F.min(F.when(F.col("year_q") != "", F.col("year_q"))).alias("quarter_min"),
        F.max(F.when(F.col("year_q") != "", F.col("year_q"))).alias("quarter_max"),
    ).select(one, "*")
    deaths = (outc_slim.where(F.col("outc_cod") == "DE").select("primaryid")
              .join(demo_slim.select("primaryid"), "primaryid", "left_semi")
              .agg(F.countDistinct("primaryid").alias("deaths")).select(one, "*"))
    drugs = _distinct_count(drug_slim.where(tx.not_blank("drugname")), "drugname", "unique_drugs").select(one, "*")
    reacs = _distinct_count(reac_slim.where(tx.not_blank("pt")), "pt", "unique_reactions").select(one, "*")
    return (cases.join(deaths, "k").join(drugs, "k").join(reacs, "k")
            .select("cases", "quarter_min", "quarter_max", "deaths", "unique_drugs", "unique_reactions"))


def dataset_profile(demo_slim: DataFrame) -> DataFrame:
    """Case count, first and last quarter ('-' when none) and the sorted quarter list."""
    valid = F.when(F.col("year_q") != "", F.col("year_q"))
    quarters = demo_slim.where(F.col("year_q") != "").select("year_q").distinct().agg(
        F.sort_array(F.collect_list("year_q")).alias("quarters"), F.lit(1).alias("k"))
    counts = demo_slim.agg(
        F.countDistinct("primaryid").alias("n_cases"),
        F.coalesce(F.min(valid), F.lit("-")).alias("first_quarter"),
        F.coalesce(F.max(valid), F.lit("-")).alias("last_quarter"),
        F.lit(1).alias("k"),
    )
    return counts.join(quarters, "k", "left").select(
        "n_cases", "first_quarter", "last_quarter",
        F.coalesce("quarters", F.array().cast("array<string>")).alias("quarters"))
