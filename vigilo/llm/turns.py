"""Places of turns in their conversations, and digests over long ordered groups."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Turns are ranked within so many successive turn numbers (a power of 2), then over these ranges.
_RANGE_BITS = 10


def place_turns(turns: DataFrame) -> DataFrame:
    """Return ``turns`` with ``place``, the turn's place in its conversation from 1, and ``token``.

    ``token`` is a 128-bit hash of role and text, a null counting as empty. Turns are ordered by
    ``turn``, nulls first; turns of one number by role, the start of the text and then
    ``token``. Rows that repeat another are turns of their own. Rows without ``conv_id`` belong
    to no conversation and are left out. No task ranks all turns of a long conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = (turns.where("conv_id IS NOT NULL").drop("place", "token")
            .withColumn("token", turn_token())
            .withColumns({"turn_range": F.shiftright(F.col("turn").cast("long"), _RANGE_BITS),
                          "turn_role": role, "turn_start": F.substring(text, 1, 16)}))
    counts = rows.groupBy("conv_id", "turn_range").count()
    earlier = Window.partitionBy("conv_id").orderBy("turn_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("conv_id").alias("of_conv"), F.col("turn_range").alias("of_range"),
                           F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("conv_id", "turn_range").orderBy("turn", "turn_role", "turn_start", "token")
    return (rows.withColumn("place", F.row_number().over(within).cast("long"))
            .join(starts, (F.col("conv_id") == F.col("of_conv")) & F.col("turn_range").eqNullSafe(F.col("of_range")))
            .withColumn("place", F.col("place") + F.col("start"))
            .drop("turn_range", "turn_role", "turn_start", "of_conv", "of_range", "start"))


def turn_token() -> Column:
    """A 128-bit hash of the columns ``role`` and ``text``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def ordered_digests(rows: DataFrame, key: str, order: str, value: str, separator: str) -> DataFrame:
    """SHA-256 of each key's values in order, joined by a separator, as ``(key, sha256)``.

    The values stream through the hash, so a key with very many of them needs no memory. Values
    and keys must not be null.
    """
    sorted_rows = (rows.select(F.col(key).alias("key"), F.col(order).alias("order"), F.col(value).alias("value"))
                   .repartition("key").sortWithinPartitions("key", "order").select("key", "value"))
    kind = dict(rows.dtypes)[key]
    return sorted_rows.mapInArrow(_digester(separator.encode()), f"`{key}` {kind}, sha256 string")


def _digester(separator: bytes):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind, names = None, None, None, None
        for batch in batches:
            kind = batch.schema.field(0).type
            done: list[tuple[object, str]] = []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is None or key != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256(value.encode())
                else:
                    state.update(separator + value.encode())
            if done:
                yield _batch(done, kind)
        if state is not None:
            yield _batch([(current, state.hexdigest())], kind)

    def _batch(done: list[tuple[object, str]], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["key", "sha256"])

    return digest
