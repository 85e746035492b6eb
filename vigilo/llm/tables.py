"""Small helpers for joins against tables whose size is only known at run time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.session import share

#: A table of a few numeric columns up to this many rows may be sent to every executor.
BROADCAST_ROWS = 500_000


def likely_matches(rows: DataFrame, hashed: str, narrow: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Prepare a join of wide ``rows`` with a ``narrow`` table: ``hashed``, a 64-bit hash, equals ``key``.

    ``rows`` get a column ``likely``, true wherever there is a match and seldom elsewhere, so
    that the others need not be shuffled. The narrow table is materialised. If it is small, it is
    marked for broadcast; else a Bloom filter of its keys is sent instead, 64 bits for four keys.
    """
    narrow = share(narrow)
    count = narrow.count()
    if count <= BROADCAST_ROWS:
        return rows.withColumn("likely", F.lit(True)), F.broadcast(narrow)

    def word(value: str) -> Column:
        return F.pmod(F.shiftright(value, 18), F.lit(count // 4 + 1))

    def bits(value: str) -> Column:
        places = [F.shiftright(value, at).bitwiseAND(63).cast("int") for at in (0, 6, 12)]
        one, two, three = (F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places)
        return one.bitwiseOR(two).bitwiseOR(three)

    words = narrow.groupBy(word(key).alias("word")).agg(F.bit_or(bits(key)).alias("word_bits"))
    flagged = rows.join(F.broadcast(words), word(hashed) == F.col("word"), "left")
    likely = F.coalesce(F.col("word_bits").bitwiseAND(bits(hashed)) == bits(hashed), F.lit(False))
    return flagged.withColumn("likely", likely).drop("word", "word_bits"), narrow
