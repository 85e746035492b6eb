"""Mix sources to target amounts of words under weights that change during training.

Every source has a weight that moves in a straight line from ``start`` to ``end``. The
integral of the line says how many words of the source are due by any moment. A document
takes up a stretch of its source's words, so the moment at which the demand reaches that
stretch is its place in training. Sorting by that place gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigilo.session import share

#: Weights of the sources in the order of their names, repeating, at the start and the end.
RISING_WEIGHTS = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))
#: How often a document may be read at most.
MOST_READS = 3

_WORD = r"[^ \t-\r]+"
# A source's documents are summed up in so many ranges of their hashes, not in one task.
_RANGE_BITS = 12


def place_documents(docs: DataFrame, weights: Sequence[tuple[float, float]] = RISING_WEIGHTS) -> DataFrame:
    """Return one row per document with its share of the mix, sorted by first position.

    Columns: ``doc_id, source, size`` (words), ``source_size``, ``target`` (words due from the
    source), ``taken`` (words read from the document, repeats counted), ``reads`` (an array
    of ``position`` from 0 to 1 and ``words``), ``position`` (of the first read, null if none)
    and ``text_key``, a hash that tells rows of the same id apart.

    All sources together supply as many words as all documents have, shared by the mean of
    each source's weights. No source supplies more than MOST_READS times its size; what it
    can't is shared among the others. The read on which a source's target falls is partial.
    A null source is a source of its own, after all others. Null and blank texts have no
    words and are never read. Rows that repeat another are separate documents. Reruns give
    the same result.
    """
    sized = share(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
                              .cast("long").alias("size"), F.xxhash64("text").alias("text_key"))
                  .withColumn("order", F.xxhash64("text_key", "doc_id"))
                  .withColumn("range", F.shiftrightunsigned("order", 64 - _RANGE_BITS)))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .select(F.col("source").alias("range_source"), F.col("range").alias("of_range"), "start"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights)

    within = (Window.partitionBy("source", "range").orderBy("order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    known = starts.join(targets, F.col("range_source").eqNullSafe(F.col("source"))).drop("source")
    placed = (sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(known, F.col("source").eqNullSafe(F.col("range_source")) & (F.col("range") == F.col("of_range")))
              .withColumn("before", F.col("before") + F.col("start")))

    def read(number: F.Column) -> F.Column:
        offset = F.col("before") + number * F.col("source_size")
        words = F.least(F.col("size"), F.greatest(F.round("target").cast("long") - offset, F.lit(0)))
        return F.struct(_moment(F.try_divide(offset + words / 2, F.col("target"))).alias("position"), words.alias("words"))

    reads = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST_READS - 1)), read), lambda r: r["words"] > 0)
    return (placed.withColumn("reads", reads)
            .select("doc_id", "source", "size", "source_size", "target",
                    F.aggregate("reads", F.lit(0).cast("long"), lambda n, r: n + r["words"]).alias("taken"),
                    "reads", F.get("reads", F.lit(0))["position"].alias("position"), "text_key")
            .repartitionByRange("position", "text_key").sortWithinPartitions("position", "text_key"))


def mixed_corpus(docs: DataFrame, weights: Sequence[tuple[float, float]] = RISING_WEIGHTS) -> DataFrame:
    """Return the rows of ``docs`` in training order, each as often as the mix reads it.

    A read counts if at least half of the document is due; documents stay whole. All columns
    of ``docs`` are kept.
    """
    # Rows that repeat id, text and source are read alike.
    reads = (place_documents(docs, weights).dropDuplicates(["doc_id", "text_key", "source"])
             .select("doc_id", "text_key", "source", "size", F.explode("reads").alias("read"))
             .where("2 * read.words >= size")
             .select(F.struct("doc_id", "text_key", "source").alias("key"), "read.position"))
    packed = docs.select(F.struct("*").alias("doc"))
    key = F.struct(F.col("doc.doc_id").alias("doc_id"), F.xxhash64("doc.text").alias("text_key"),
                   F.col("doc.source").alias("source"))
    return (packed.withColumn("key", key).join(reads, "key")
            .repartitionByRange("position").sortWithinPartitions("position").select("doc.*"))


def source_targets(sources: DataFrame, weights: Sequence[tuple[float, float]]) -> DataFrame:
    """Add ``start``/``end`` weights and ``target`` words to one row per source.

    Sources fill up at a common level times their weight until they are exhausted. The level
    that uses all words is the highest one found by taking the sources as exhausted one
    after the other, the scarcest first.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.struct(F.lit(float(a)).alias("start"), F.lit(float(b)).alias("end")) for a, b in weights])
    weighed = (sources.withColumn("schedule", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
               .withColumn("weight", (F.col("schedule.start") + F.col("schedule.end")) / 2)
               .withColumn("most", F.col("source_size") * MOST_READS))
    scarcest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    exhausted = F.coalesce(F.sum("most").over(scarcest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(scarcest.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levelled = (weighed.withColumn("total", F.sum("source_size").over(everything))
                .withColumn("level", (F.col("total") - exhausted) / open_weight)
                .withColumn("level", F.max("level").over(everything)))
    return levelled.select("source", "source_size", "schedule",
                           F.least(F.col("level") * F.col("weight"), F.col("most").cast("double")).alias("target"))


def _moment(share_due: F.Column) -> F.Column:
    """When a source with the row's schedule has supplied this share of its target."""
    start, end = F.col("schedule.start"), F.col("schedule.end")
    return share_due * (start + end) / (start + F.sqrt(start * start + (end * end - start * start) * share_due))
