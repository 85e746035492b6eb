"""Fingerprints that keep every word-shingle hash below a fixed share of the hash range.

Which hashes are kept depends on the hash alone, so two fingerprints can be merged or compared
whatever the sizes of their texts: the share of one that occurs in the other estimates how
much of its text the other contains. Everything here is SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigilo.session import share

#: Words in a shingle, and one in how many shingle hashes is kept.
SHINGLE_WORDS = 5
SCALE = 8

_BLANKS = " \t\n\x0b\x0c\r"
_HIGHEST_KEPT = -(1 << 63) + (1 << 64) // SCALE


def fingerprint(text: Column) -> Column:
    """The kept hashes of a text as a sorted array of longs.

    A text of fewer than SHINGLE_WORDS words is one shingle. If no hash is low enough, the
    lowest one is kept, so only texts without words (null, empty, blank) have an empty
    fingerprint. Case counts as equal.
    """
    def kept(every: Column) -> Column:
        low = F.filter(every, lambda h: h < _HIGHEST_KEPT)
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array(F.array_min(every)))

    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_BLANKS)), f"[{_BLANKS}]+")
    return _let(words, lambda w: F.when(F.get(w, F.lit(0)) != "", _let(_shingles(w), kept))
                .otherwise(F.array().cast("array<long>")))


def _shingles(words: Column) -> Column:
    """Hash every run of five words: neighbours in pairs, pairs of pairs, and the fifth word.

    Past the last word there are nulls, which a hash passes over, so the first run of a short
    text covers all its words.
    """
    def joined(one: Column, other: Column) -> Column:
        return F.zip_with(one, other, lambda a, b: F.xxhash64(a, b))

    n = F.size(words)
    runs = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(
        joined(h, F.slice(h, 2, n)), lambda pairs: joined(joined(pairs, F.slice(pairs, 3, n)), F.slice(h, 5, n))))
    return F.slice(runs, 1, F.greatest(n - SHINGLE_WORDS + 1, F.lit(1)))


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once for all places where ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merged(one: Column, other: Column) -> Column:
    """The fingerprint of two texts taken together."""
    both = F.array_sort(F.array_union(one, other))
    low = F.filter(both, lambda h: h < _HIGHEST_KEPT)
    return F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two texts; 1 if neither has words."""
    either = F.size(F.array_union(one, other))
    return F.when(either == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(one, other)) / F.greatest(either, F.lit(1)))


def containment(one: Column, other: Column) -> Column:
    """Estimated share of the first text that the other contains; 1 if the first has no words."""
    return F.when(F.size(one) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(one, other)) / F.greatest(F.size(one), F.lit(1)))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, the next one, and an edited text made of both.

    The edited text has the last quarter of its code points (rounded down) replaced by as many
    from the beginning of the next document, or by all of it if it is shorter. Documents
    follow each other by ``doc_id``, nulls first, equal ids by a hash of the text, and the
    last is followed by the first. Returns ``doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, next_fingerprint`` for every row. Null texts count as empty. Rows
    that repeat id and text count as one document here, but each gets its result.
    """
    text = F.coalesce("text", F.lit(""))
    # One key without nulls serves the grouping and both joins, so texts are shuffled once.
    rows = docs.select("doc_id", F.xxhash64("doc_id", text).alias("key"), text.alias("text"))
    texts = rows.groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"),
                                    F.count("*").alias("repeats"))
    follows = _next_rows(rows.select("doc_id", "key", F.length("text").alias("n_chars")))
    # Reads the same columns as the other use of the texts, so that they share the shuffle.
    heads = (texts.join(follows, texts["key"] == follows["next.key"]).where("repeats > 0 OR doc_id IS NULL")
             .select(F.col("own.key").alias("of_key"), fingerprint(F.col("text")).alias("next_fingerprint"),
                     F.left("text", F.floor(F.col("n_chars") / 4).cast("int")).alias("head")))
    joined = texts.join(heads, F.col("key") == F.col("of_key"))
    n = F.length("text")
    edited = F.concat(F.left("text", (n - F.floor(n / 4)).cast("int")), F.col("head"))
    return (joined.select("doc_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"),
                          "next_fingerprint", "repeats")
            .select("doc_id", "n_chars", "edited", fingerprint(F.col("text")).alias("fingerprint"),
                    fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint",
                    F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("copy")).drop("copy"))


def _next_rows(keys: DataFrame) -> DataFrame:
    """``own`` and ``next`` key of every distinct row, and the row's ``n_chars``.

    Rows are dealt out by ranges of the id and follow each other within a range. Only the
    first row of each range is needed to close the gaps between ranges.
    """
    own = F.struct("doc_id", "key").alias("own")
    ranged = share(keys.distinct().repartitionByRange("doc_id", "key")
                   .select(own, "n_chars", F.spark_partition_id().alias("range")))
    by_range = Window.orderBy("range")  # one row per range
    firsts = ranged.groupBy("range").agg(F.min("own").alias("first"))
    opening = (firsts.withColumn("after", F.coalesce(F.lead("first").over(by_range),
                                                     F.first("first").over(by_range)))
               .select("range", "after"))
    within = Window.partitionBy("range").orderBy("own")
    return (ranged.withColumn("next", F.lead("own").over(within)).join(F.broadcast(opening), "range")
            .select("own", F.coalesce("next", "after").alias("next"), "n_chars"))
