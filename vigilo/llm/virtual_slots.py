"""Put documents into shards of nearly equal size by way of fixed virtual slots.

A document's slot is a hash and never changes. A small map says which shard holds each slot.
When shards fill unevenly or are added, only the map is edited: a few slots move, and with
them only their documents. Every edit is stored as a new version of the map.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigilo.session import share

SLOTS = 4096
#: Bytes that a document takes up besides its text.
OVERHEAD = 8


def with_slots(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, virtual_slot)`` for every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus OVERHEAD; a null text counts as empty.
    Id and text decide on the slot, so copies under different ids spread over many slots.
    """
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
            .withColumn("virtual_slot", _slot("doc_id", "text_crc32")))


def _slot(doc_id: str | F.Column, crc: str | F.Column) -> F.Column:
    return F.pmod(F.xxhash64(doc_id, crc), F.lit(SLOTS)).cast("int")


def slot_bytes(slotted: DataFrame) -> list[int]:
    """Total bytes of each slot."""
    found = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("size")).collect()  # SLOTS rows at most
    totals = [0] * SLOTS
    for row in found:
        totals[row["virtual_slot"]] = row["size"]
    return totals


def rebalance(totals: Sequence[int], shards: int, current: Sequence[int] | None = None,
              tolerance: float = 0.01) -> list[int]:
    """Return the shard of every slot so that the shards hold nearly equal bytes.

    Without a ``current`` map the largest slots are dealt first, each to the emptiest shard.
    With one, slots stay where they are unless their shard is over the mean by more than
    ``tolerance`` or no longer exists; those that leave go to the emptiest shards.
    """
    mean = sum(totals) / shards
    owner = list(current) if current is not None else [-1] * len(totals)
    held = [0] * shards
    leaving = []
    for slot in sorted(range(len(totals)), key=lambda s: -totals[s]):
        shard = owner[slot]
        if 0 <= shard < shards and held[shard] + totals[slot] <= mean * (1 + tolerance):
            held[shard] += totals[slot]
        else:
            leaving.append(slot)
    emptiest = [(size, shard) for shard, size in enumerate(held)]
    heapq.heapify(emptiest)
    for slot in leaving:
        size, shard = heapq.heappop(emptiest)
        owner[slot] = shard
        heapq.heappush(emptiest, (size + totals[slot], shard))
    return owner


def store_map(spark: SparkSession, folder: str, owner: Sequence[int], version: int) -> None:
    """Store a map as one more version in ``folder``; an existing version is never replaced."""
    rows = [(slot, shard) for slot, shard in enumerate(owner)]
    (spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1)
     .write.parquet(f"{folder}/version={version}"))


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """Read one version of the map as ``(virtual_slot, shard)``, the newest one by default."""
    versions = spark.read.parquet(folder)
    wanted = version if version is not None else versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == wanted).select("virtual_slot", "shard")


def number_rows(slotted: DataFrame, shard_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Rows are numbered within their virtual slot, behind the slots before it in the shard, so
    no task needs all rows of a shard.
    """
    counts = slotted.groupBy("virtual_slot").count().join(F.broadcast(shard_map), "virtual_slot")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (slotted.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), "virtual_slot")  # SLOTS rows at most
            .withColumn("slot", F.col("start") + F.col("place")).drop("start", "place"))


def shard_rows(docs: DataFrame, shards: int, folder: str) -> DataFrame:
    """Place every row of ``docs`` and store the map in ``folder``.

    Returns ``doc_id, size, text_crc32, virtual_slot, shard, slot``. If the folder holds a map
    already, that map is edited. No rows give no rows, and shards may stay empty.
    """
    slotted = share(with_slots(docs))
    shard_map = _next_map(slotted, shards, folder)
    return number_rows(slotted, shard_map)


def shard_documents(docs: DataFrame, shards: int, folder: str) -> DataFrame:
    """Return ``docs`` with the column ``shard`` (replaced if there is one); see shard_rows."""
    shard_map = _next_map(with_slots(docs), shards, folder)
    packed = docs.select(F.struct("*").alias("doc"))
    slot = _slot("doc.doc_id", F.crc32(F.coalesce("doc.text", F.lit(""))))
    return (packed.withColumn("virtual_slot", slot).join(F.broadcast(shard_map), "virtual_slot")
            .select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "shard"], "shard"))


def _next_map(slotted: DataFrame, shards: int, folder: str) -> DataFrame:
    spark = slotted.sparkSession
    version, current = _newest(spark, folder)
    store_map(spark, folder, rebalance(slot_bytes(slotted), shards, current), version + 1)
    return load_map(spark, folder, version + 1)


def _newest(spark: SparkSession, folder: str) -> tuple[int, list[int] | None]:
    """The newest version number and its map; 0 and None for a folder without one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return 0, None
    version = spark.read.parquet(folder).agg(F.max("version")).first()[0]
    rows = load_map(spark, folder, version).orderBy("virtual_slot").collect()
    return version, [row["shard"] for row in rows]
