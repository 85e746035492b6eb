"""Reaction terms of similar meaning, grouped by the ingredients that they are reported with.

Terms that mean the same are seldom reported together, but they are reported with the same
drugs. Each term has a profile: how much more often than expected it occurs with each
ingredient. Every term then follows the most similar term among those with more cases (or as
many, and later in text order), if it is similar enough, and the terms that follow each other up to one leader are a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions import text as tx
from vigilo.session import share


def term_clusters(drug_slim: DataFrame, reac_slim: DataFrame, least_cases: int = 5, similarity: float = 0.6,
                  profile_size: int = 50) -> DataFrame:
    """(pt_norm, cluster, n_cases, similarity) for every reaction term; ``cluster`` is its leader's name.

    Terms with fewer than ``least_cases`` cases lead only themselves. A profile keeps its
    ``profile_size`` strongest ingredients. ``similarity`` is the cosine of a term's profile and
    that of the term it follows, null for leaders. Ties go to the first term in text order, so
    reruns agree. The work grows with the cases once, for counting; the rest works on the vocabulary.
    """
    reactions = reac_slim.where(tx.not_blank("pt_norm")).select("primaryid", "pt_norm").distinct()
    drugs = drug_slim.where(F.col("prod_ai_norm") != "").select("primaryid", F.col("prod_ai_norm").alias("ai")).distinct()
    terms = share(reactions.groupBy("pt_norm").agg(F.count(F.lit(1)).alias("n_cases")))
    met = share(reactions.join(drugs, "primaryid").groupBy("pt_norm", "ai").agg(F.count(F.lit(1)).alias("n")))
    # How often a term and an ingredient would meet if they had nothing to do with each other.
    of_term = met.groupBy("pt_norm").agg(F.sum("n").alias("n_term"))
    of_ai = met.groupBy("ai").agg(F.sum("n").alias("n_ai"))
    total = met.agg(F.sum("n").alias("n_all"))
    lift = F.log(F.col("n") * F.col("n_all") / (F.col("n_term") * F.col("n_ai")))
    strongest = Window.partitionBy("pt_norm").orderBy(F.desc("weight"), "ai")
    profiles = (met.join(of_term, "pt_norm").join(of_ai, "ai").join(F.broadcast(total))  # one row
                .join(terms.where(F.col("n_cases") >= least_cases), "pt_norm")
                .withColumn("weight", F.sqrt("n") * lift).where("weight > 0")
                .withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= profile_size))
    length = profiles.groupBy("pt_norm").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    unit = share(profiles.join(length, "pt_norm").select("pt_norm", "n_cases", "ai", (F.col("weight") / F.col("length")).alias("w")))

    rank = F.struct("n_cases", "pt_norm")
    own, other = unit.select("ai", "pt_norm", "w", rank.alias("rank")), unit.select("ai", F.col("pt_norm").alias("leader"), F.col("w").alias("v"), rank.alias("above"))
    alike = (own.join(other, "ai").where("above > rank").groupBy("pt_norm", "leader")
             .agg(F.round(F.sum(F.col("w") * F.col("v")), 9).alias("similarity")).where(F.col("similarity") >= similarity))
    follows = share(alike.groupBy("pt_norm").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "leader")).alias("best"))
                    .select("pt_norm", F.col("best.leader").alias("leader"), (-F.col("best.s")).alias("similarity")))
    return (terms.join(_leaders(follows), "pt_norm", "left").join(follows.select("pt_norm", "similarity"), "pt_norm", "left")
            .select("pt_norm", F.coalesce("leader", "pt_norm").alias("cluster"), "n_cases", "similarity"))


def _leaders(follows: DataFrame) -> DataFrame:
    """(pt_norm, leader) at the end of each chain; every round doubles the steps taken."""
    reached = follows.select("pt_norm", "leader")
    while True:
        onward = reached.select(F.col("pt_norm").alias("leader"), F.col("leader").alias("next"))
        stepped = share(reached.join(onward, "leader", "left").select(
            "pt_norm", F.coalesce("next", "leader").alias("leader"), F.col("next").isNotNull().alias("moved")))
        if not stepped.where("moved").take(1):
            return stepped.select("pt_norm", "leader")
        reached = stepped.select("pt_norm", "leader")
