"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.session import share


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of the edges ``(a, b)`` of longs.

    ``component`` is the smallest node reachable. Large-star and small-star steps alternate
    until the edges form stars, which takes about log(nodes) rounds. A node's smallest
    neighbour comes from a partial aggregate, so a node with very many edges is never
    gathered in one task; each round is checkpointed. Loops and repeated edges are
    harmless, no edges give no rows.
    """
    edges = _settled(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                  F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = _settled(_hook(both, F.col("b") > F.col("a")))
        edges = _settled(_hook(edges, F.lit(True)).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _hook(edges: DataFrame, which: F.Column) -> DataFrame:
    """Link the chosen neighbours of every node ``a``, and ``a`` itself, to the smallest."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = edges.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.union(own).where("a != b")


def _settled(edges: DataFrame) -> DataFrame:
    """Checkpoint the edges, and leave few of them in few partitions."""
    edges = share(edges)
    return edges.coalesce(edges.count() // 200_000 + 1)
