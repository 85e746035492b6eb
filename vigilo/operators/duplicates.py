"""Reports with different case ids that probably describe the same event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.functions import text as tx


def _known(c: str) -> Column:
    """The value in one spelling; NULL where it is blank or given as unknown."""
    value = F.upper(tx.strip(c))
    return F.when((value != "") & (value != "UNK"), value)


def suspected_duplicates(demo_slim: DataFrame, drug_slim: DataFrame, reac_slim: DataFrame) -> DataFrame:
    """Pairs of cases with the same event day, a shared ingredient and a shared reaction.

    Sex, country and age must not contradict each other; an unknown value fits any other. Every
    case is entered under each combination of its day, an ingredient and a reaction, so only
    cases that share all three ever meet. Columns: primaryid_a < primaryid_b, event_dt,
    shared_ingredients and shared_reactions. Each pair comes once.
    """
    days = (demo_slim.where(tx.full_date("event_dt").isNotNull())
            .select("primaryid", tx.strip("event_dt").alias("event_dt"), _known("sex").alias("sex"),
                    _known("occr_country").alias("country"), "age").distinct())
    ingredients = drug_slim.where(F.col("prod_ai_norm") != "").select("primaryid", F.col("prod_ai_norm").alias("ingredient")).distinct()
    reactions = reac_slim.where(F.col("pt_norm") != "").select("primaryid", F.col("pt_norm").alias("reaction")).distinct()
    entries = days.join(ingredients, "primaryid").join(reactions, "primaryid")
    shared = ["event_dt", "ingredient", "reaction"]

    def agree(c: str) -> Column:
        return F.coalesce(F.col(f"a.{c}") == F.col(f"b.{c}"), F.lit(True))

    met = (entries.alias("a").join(entries.alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in shared])
           .where((F.col("a.primaryid") < F.col("b.primaryid")) & agree("sex") & agree("country") & agree("age")))
    # A case has few ingredients and reactions, so these sets stay small.
    return (met.groupBy(F.col("a.primaryid").alias("primaryid_a"), F.col("b.primaryid").alias("primaryid_b"), F.col("a.event_dt").alias("event_dt"))
            .agg(F.size(F.collect_set("a.ingredient")).cast("long").alias("shared_ingredients"),
                 F.size(F.collect_set("a.reaction")).cast("long").alias("shared_reactions")))
