"""A trie of conversation prefixes, built by halving the depth as in a van Emde Boas layout.

Long conversations are cut at half their depth, the halves again at half of theirs, and so on
until a piece has at most PIECE turns. Every prefix that ends at a cut gets a name made of the
name at the cut above and the turns between, so equal prefixes have equal names wherever they
occur. All pieces, the upper trie and the forests under it, are then worked on at once, each
from the name it starts with. Totals go the other way: summed within the pieces first, then
grafted onto the pieces above, pair by pair.

A conversation counts for a subtree only through the nodes it owns, those of which it is the
smallest member. These are the end of its path, so sums along single conversations, added up
per node, give subtree totals without listing the ancestors of any node.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigilo.llm.turns import place_turns
from vigilo.session import share

#: Most turns in a piece that is not cut further.
PIECE = 32

_WORD = r"[^ \t-\r]+"


class Trie(NamedTuple):
    """``nodes``: one row per node; ``ends``: the node (``name``) at which each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_trie(turns: DataFrame) -> Trie:
    """Build the trie of ``turns`` (``conv_id, turn, role, text``); see place_turns for the order.

    A node is a distinct sequence of first turns (role and text). Columns of ``nodes``: ``name``
    (its hash), ``conv_id`` (the smallest conversation that starts with it), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` of its
    subtree: the words that need no second run when shared prefixes are computed once. The
    text of a node is turn ``depth`` of ``conv_id``. No turns give no nodes.
    """
    steps = turn_steps(turns)
    return build_trie(steps, steps.select("conv_id").distinct())


def turn_steps(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, token, words`` of every turn, all that the trie needs to know of it."""
    words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    counted = turns.select("conv_id", "turn", "role", "text", words.alias("words"))
    return place_turns(counted).select("conv_id", F.col("place").alias("depth"), "token", "words")


def build_trie(steps: DataFrame, conversations: DataFrame) -> Trie:
    """Build the trie of ``steps``; ``conversations`` lists every ``conv_id``, also those without turns."""
    pieces = share(steps.withColumn("piece", _piece(F.col("depth"))).groupBy("conv_id", "piece")
                   .agg(F.sort_array(F.collect_list(F.struct("depth", "token", "words"))).alias("turns")))
    most = pieces.agg(F.max("piece")).first()[0] or 0
    root = _hash(F.lit("").cast("binary"))
    top = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("name"),
                               F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("words"))
    path = share(_name_turns(pieces, root, most).unionByName(top))

    ends = path.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"))
    met = (path.withColumn("ended", F.lit(0)).unionByName(ends.withColumn("ended", F.lit(1)), allowMissingColumns=True)
           .groupBy("name").agg(
               F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
               F.max("words").alias("words"), F.sum(1 - F.col("ended")).alias("n_convs"), F.sum("ended").alias("n_ends")))
    met = share(met)
    owned = met.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
                       (F.col("n_convs") == F.col("n_ends")).cast("long").alias("n_leaves"))
    totals = _subtree_totals(path.select("conv_id", "depth", "name"), owned, most)
    children = met.where("parent IS NOT NULL").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    parents = met.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (met.join(totals, "name").join(children, "name", "left").join(parents, "parent", "left")
             .select("name", "conv_id", "depth", "parent_conv_id", "n_convs",
                     F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens"))
    return Trie(nodes, ends)


def _name_turns(pieces: DataFrame, root: Column, most: int) -> DataFrame:
    """``conv_id, depth, name, parent, words`` of every turn, ``name`` being that of the prefix it ends."""
    full = (pieces.where(F.size("turns") == PIECE)
            .select("conv_id", "piece", _hash(F.array_join(F.transform("turns", lambda t: F.hex(t["token"])), "")).alias("digest")))
    if most:
        cuts = _name_cuts(full, root, most)
        either_side = cuts.select("conv_id", F.explode(F.array(
            F.struct(F.col("cut").alias("piece"), F.col("name").alias("start")),
            F.struct((F.col("cut") - 1).alias("piece"), F.lit(None).cast("binary").alias("start")))).alias("side"), "name")
        borders = either_side.groupBy("conv_id", "side.piece").agg(
            F.max("side.start").alias("start"), F.max(F.when(F.col("side.start").isNull(), F.col("name"))).alias("end"))
        bordered = pieces.join(borders, ["conv_id", "piece"], "left")
    else:
        bordered = pieces.withColumns({"start": F.lit(None).cast("binary"), "end": F.lit(None).cast("binary")})
    chain = F.aggregate("turns", F.array(F.coalesce("start", root)), lambda names, t: F.concat(
        names, F.array(_hash(F.concat(F.element_at(names, -1), t["token"])))))
    # A prefix that ends at a cut has one name, also for conversations that go no further.
    named = bordered.withColumn("chain", chain).withColumn("names", F.when(
        F.col("end").isNotNull(), F.concat(F.slice("chain", 1, PIECE), F.array("end"))).otherwise(F.col("chain")))
    steps = F.transform("turns", lambda t, i: F.struct(
        t["depth"].alias("depth"), F.get("names", i + 1).alias("name"), F.get("names", i).alias("parent"),
        t["words"].alias("words")))
    return named.select("conv_id", F.inline(steps))


def _name_cuts(full: DataFrame, root: Column, most: int) -> DataFrame:
    """Name the prefix of ``cut`` full pieces as ``conv_id, cut, name``.

    Cuts between pairs of pieces are named first, by the same rule; a cut inside a pair follows
    from the one before it.
    """
    first = full.where("piece % 2 = 0")
    if most <= 1:
        return first.where("piece = 0").select(
            "conv_id", F.lit(1).cast("long").alias("cut"), _hash(F.concat(root, "digest")).alias("name"))
    pairs = full.groupBy("conv_id", F.shiftright("piece", 1).alias("piece")).agg(
        F.count("*").alias("n"), _hash(F.concat(F.min_by("digest", "piece"), F.max_by("digest", "piece"))).alias("digest"))
    upper = (_name_cuts(pairs.where("n = 2").drop("n"), root, most // 2)
             .select("conv_id", (2 * F.col("cut")).alias("cut"), "name"))
    lower = (first.join(upper.withColumnRenamed("cut", "piece"), ["conv_id", "piece"], "left")
             .where("piece = 0 OR name IS NOT NULL")
             .select("conv_id", (F.col("piece") + 1).alias("cut"),
                     _hash(F.concat(F.coalesce("name", root), "digest")).alias("name")))
    return upper.unionByName(lower)


def _subtree_totals(path: DataFrame, owned: DataFrame, most: int) -> DataFrame:
    """Sum ``saved_tokens`` and ``n_leaves`` of all nodes at or below each ``name``."""
    sums = ("saved_tokens", "n_leaves")
    valued = (path.join(owned, ["conv_id", "depth"], "left").fillna(0, list(sums))
              .withColumn("piece", _piece(F.col("depth"))))
    if most:
        valued = share(valued)
    downwards = Window.partitionBy("conv_id", "piece").orderBy(F.desc("depth"))
    within = valued.withColumns({c: F.sum(c).over(downwards) for c in sums})
    if most:
        pieces = valued.groupBy("conv_id", "piece").agg(*[F.sum(c).alias(c) for c in sums])
        below = _graft(pieces, sums, most).withColumnsRenamed({c: f"below_{c}" for c in sums})
        within = (within.join(below, ["conv_id", "piece"])
                  .withColumns({c: F.col(c) + F.col(f"below_{c}") for c in sums}))
    return within.groupBy("name").agg(*[F.sum(c).alias(c) for c in sums])


def _graft(pieces: DataFrame, sums: tuple[str, ...], most: int) -> DataFrame:
    """Replace the sums of each piece by those of all pieces below it in its conversation.

    Pairs of pieces are grafted first, by the same rule; what is left is the other half of the pair.
    """
    if not most:
        return pieces.withColumns({c: F.lit(0).cast("long") for c in sums})
    pair = F.shiftright("piece", 1)
    above = _graft(pieces.groupBy("conv_id", pair.alias("piece")).agg(*[F.sum(c).alias(c) for c in sums]), sums, most // 2)
    above = above.select("conv_id", F.col("piece").alias("pair"), *[F.col(c).alias(f"pair_{c}") for c in sums])
    halves = Window.partitionBy("conv_id", "pair").orderBy("piece")
    return (pieces.withColumn("pair", pair).withColumns({c: F.lead(c, 1, 0).over(halves) for c in sums})
            .join(above, ["conv_id", "pair"])
            .select("conv_id", "piece", *[(F.col(c) + F.col(f"pair_{c}")).alias(c) for c in sums]))


def _piece(depth: Column) -> Column:
    return F.greatest(F.floor((depth - 1) / PIECE), F.lit(0)).cast("long")


def _hash(value: Column) -> Column:
    return F.unhex(F.md5(value))
