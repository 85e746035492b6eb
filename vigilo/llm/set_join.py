"""Join documents whose sets of word shingles are nearly equal (exact Jaccard similarity).

The search is a T-occurrence search over inverted lists, as in DivideSkip: a partner of a
document with n shingles must occur in at least T of the document's n lists, so the
shortest n - T + 1 lists are merged, and only the documents found there are looked up in
the long lists by binary search. To run it in bounded pieces, documents first meet in
families:

1. Two sets that differ in at most D shingles agree on at least one of D + 1 parts of the
   hash range. Every set sends a signature of each part, and sets with an equal signature
   belong to one family. This loses no link. D grows with the size of the smaller set, so
   a set takes part once for each range of sizes that its partners can have, and families
   never reach from small sets to large ones. Repeats within a map task are linked there,
   so a signature that very many near copies share does not gather in one task.
2. Families are packed into blocks of a limited number of shingles. In a family too large
   for a block, every set is first compared with one of them. Sets that link with it are
   connected already, so only the others are compared with all: the family is cut into
   chunks, and every pair of chunks with such a set becomes a block of its own.
3. Each block builds its inverted lists and searches them for every set. It reports which
   sets are connected, not every link.

Equal sets are one set throughout, whatever the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.components import connected_components
from vigilo.llm.tables import likely_matches
from vigilo.llm.words import Words, hash_words, mix, shingle_sets, text_slices
from vigilo.session import share

#: Shingles of the sets in a block, or in a chunk of a large family.
BLOCK_SHINGLES = 500_000
#: Signatures that meet in one task's group.
_BUCKET_SIGNATURES = 1_000_000
#: Differences that one row of signatures allows for; steps of about a quarter.
_STEPS = np.unique(np.floor(1.25 ** np.arange(100)).astype(np.int64) - 1)


def near_duplicate_classes(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, one row for each row of ``docs``.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity
    of ``percent`` / 100 or more. ``component_id`` is the smallest ``doc_id`` reachable over
    links. A text with fewer than ``size`` words has its word sequence as its only shingle.
    A null or blank text has no shingle and no link, so its component is its own id. Rows
    that repeat an id are separate documents; a null id counts only where no other id is
    reachable. Other columns are ignored. No rows give no rows.
    """
    labelled = _labelled(docs, size, percent)
    least = labelled.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    return (labelled.join(least, "component", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("least_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_per_class(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Return the rows of ``docs`` without near copies: one row of each linked group stays.

    The row with the smallest id stays, with its columns unchanged. Rows that repeat both id
    and text are copies too. Rows with a null or blank text link with nothing and all stay.
    """
    rows = (_labelled(docs, size, percent).where("n_shingles > 0")
            .groupBy("component", "doc_id", "text_key").count())
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    marked = (rows.withColumn("key", order)
              .join(rows.groupBy("component").agg(F.min(order).alias("first")), "component")
              .select("doc_id", "text_key", (F.col("key") == F.col("first")).alias("stays"), "count"))
    changes = marked.where("NOT stays OR count > 1").select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "stays")
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_key"))
    packed, changes = likely_matches(packed, "text_key", changes, "key")
    found = packed.where("likely").join(changes, (F.col("text_key") == F.col("key"))
                                        & F.col("doc.doc_id").eqNullSafe(F.col("id")), "left")
    repeated = found.where("stays").dropDuplicates(["id", "key"])
    staying = packed.where("NOT likely").select("doc.*").union(found.where("stays IS NULL").select("doc.*"))
    return staying.union(repeated.select("doc.*"))


def _labelled(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component)`` for every row; a component is a set id."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    sets = share(texts.mapInArrow(_described(size, percent),
                                  "doc_id long, text_key long, n_shingles long, set_id long, seats array<long>"))
    reach = _components_of_sets(texts, sets, size, percent)
    return (sets.join(reach, "set_id", "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component", "set_id").alias("component")))


def _components_of_sets(texts: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """``(set_id, component)`` for every set that links with another one."""
    shingles = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    # A set sends a signature for each difference it may have, in each range of sizes.
    expected = shingles * (100 - percent) // percent * 2
    buckets = max(2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), expected // _BUCKET_SIGNATURES)
    signatures = texts.select("text").mapInArrow(
        _signed(size, percent, buckets), "bucket int, signatures binary, links binary")
    met = signatures.groupBy("bucket").applyInArrow(_meet, "a long, b long")
    families = share(connected_components(met))

    # One document stands for all that have the set.
    seated = share(sets.select("set_id", "n_shingles", F.struct("text_key", "doc_id").alias("holder"), F.explode("seats").alias("node"))
                   .join(families, "node").groupBy("set_id", "component")
                   .agg(F.min("holder").alias("holder"), F.first("n_shingles").alias("n_shingles")))
    weights = share(seated.groupBy("component").agg(F.sum("n_shingles").alias("weight"), F.min("set_id").alias("first")))
    large = weights.where(F.col("weight") > BLOCK_SHINGLES).select("component", "first")
    n_blocks = (weights.agg(F.sum("weight")).first()[0] or 0) // BLOCK_SHINGLES + 1

    whole = seated.join(large, "component", "left_anti").select(
        "set_id", F.struct(F.pmod(F.xxhash64("component"), F.lit(n_blocks)).alias("block"), F.lit(-1).alias("low"), F.lit(-1).alias("high")).alias("place"))
    with_first = share(_linked_with_first(texts, seated.join(large, "component"), size, percent))
    holders = seated.groupBy("set_id").agg(F.min("holder").alias("holder"))
    places = whole.unionByName(_pairs_of_chunks(with_first)).groupBy("set_id").agg(F.collect_set("place").alias("places"))
    links = (_elements(texts, holders.join(places, "set_id"), size, "places array<struct<block: long, low: int, high: int>>")
             .select("set_id", "elements", F.explode("places").alias("place"))
             .groupBy("place").applyInPandas(_searched(percent), "a long, b long"))
    near = with_first.where("linked").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    return connected_components(links.union(near)).withColumnRenamed("node", "set_id")


def _elements(texts: DataFrame, holders: DataFrame, size: int, *more: str) -> DataFrame:
    """``set_id, elements`` of the documents in ``holders``, with its columns ``more`` ("name type")."""
    names = [column.partition(" ")[0] for column in more]
    wanted = holders.select(F.col("holder.text_key").alias("key"), F.col("holder.doc_id").alias("id"), *names)
    texts, wanted = likely_matches(texts, "text_key", wanted, "key")
    return (texts.where("likely").join(wanted, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
            .select("text", *names).mapInArrow(_packed(size), ", ".join(["set_id long", "elements binary", *more])))


def _linked_with_first(texts: DataFrame, seated: DataFrame, size: int, percent: int) -> DataFrame:
    """Whether each set of a large family links with its ``first`` one."""
    firsts = (_elements(texts, seated.where("set_id = first"), size, "component long")
              .select("component", F.col("set_id").alias("first"), F.col("elements").alias("first_elements")))
    alike = F.arrow_udf(_alike(percent), "boolean")
    linked = (_elements(texts, seated, size, "component long", "n_shingles long").join(firsts, "component")
              .select("component", "set_id", "first", "n_shingles", alike("elements", "first_elements").alias("linked")))
    return linked.dropDuplicates(["component", "set_id"])


def _pairs_of_chunks(with_first: DataFrame) -> DataFrame:
    """``(set_id, place)`` in the blocks of all pairs of chunks but those of linked sets alone."""
    kinds = with_first.groupBy("component").agg(*[
        F.ceil(F.coalesce(F.sum(F.when(F.col("linked") == linked, F.col("n_shingles"))), F.lit(0)) / BLOCK_SHINGLES).cast("int").alias(name)
        for name, linked in (("near", True), ("others", False))])
    hashed = F.xxhash64("set_id")
    # The chunks of sets that are not linked yet come first; each of them meets every chunk.
    own = F.when(F.col("linked"), F.col("others") + F.pmod(hashed, F.col("near"))).otherwise(F.pmod(hashed, F.col("others")))
    meets = F.when(F.col("linked"), F.col("others")).otherwise(F.col("others") + F.col("near"))
    return (with_first.join(kinds, "component").where("others > 0")
            .select("set_id", F.col("component").alias("block"), own.cast("int").alias("own"),
                    F.explode(F.sequence(F.lit(0), meets - 1)).alias("other"))
            .select("set_id", F.struct("block", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("place")))


def _alike(percent: int):
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right, strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(found, pa.bool_())
    return alike


def _set_ids(sets: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that have a set, where each set begins, and an id made of its elements."""
    rows, first, count = np.unique(sets.row, return_index=True, return_counts=True)
    if not len(rows):
        return rows, first, np.zeros(0, np.uint64)
    total = np.add.reduceat(mix(sets.hash), first)
    return rows, first, mix(total ^ count.astype(np.uint64))


def _described(size: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(hash_words(part.column("text")), size)
                n, ids = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.uint64)
                rows, first, set_ids = _set_ids(sets)
                n[rows] = np.diff(first, append=len(sets.row))
                ids[rows] = set_ids
                held = [(np.flatnonzero(chosen), seats) for chosen, seats, _ in _seats(n, ids, percent)]
                order = np.argsort(np.concatenate([row for row, _ in held]), kind="stable")
                ends = np.cumsum(sum(np.bincount(row, minlength=len(n)) for row, _ in held))
                seats = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]), pa.int32()),
                    pa.array(np.concatenate([seat for _, seat in held])[order].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), part.column("text_key"),
                     pa.array(n), pa.array(ids.view(np.int64)), seats],
                    ["doc_id", "text_key", "n_shingles", "set_id", "seats"])
    return describe


def _packed(size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(hash_words(part.column("text")), size)
                rows, first, ids = _set_ids(sets)
                elements = [x.tobytes() for x in np.split(sets.hash, first[1:])] if len(first) else []
                more = [name for name in part.schema.names if name != "text"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids.view(np.int64)), pa.array(elements, pa.binary()), *[part.column(c).take(pa.array(rows)) for c in more]],
                    ["set_id", "elements", *more])
    return pack


def _differences(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles two linked sets can differ in, if the smaller one has ``n``."""
    return n * (100 - percent) // percent


def _seats(count: np.ndarray, ids: np.ndarray, percent: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ranges of partner sizes that sets take part in.

    Each entry has the sets chosen, their ids in that range, and the differences allowed. The
    range follows from the smaller set of a pair, so a set is in the range of its own size
    and in those of all smaller sizes that could still link with it.
    """
    own = np.searchsorted(_STEPS, _differences(count, percent))
    least = np.searchsorted(_STEPS, _differences(-(-count * percent // 100), percent))
    found = []
    for below in range(int((own - least).max(initial=0)) + 1):
        chosen = (own - below >= least) & (count > 0)
        level = own[chosen] - below
        found.append((chosen, mix(ids[chosen] + level.astype(np.uint64)), _STEPS[level]))
    return found


def _signatures(sets: Words, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signature and seat of the fullest parts of every set, one more than it may have differences.

    Parts that differ are too few to push out the fullest part that two sets have in common, so
    they still meet. Parts with a single shingle would bring together all texts with a common phrase.
    Parts without shingles don't count; where too few others remain, the set is cut again by
    another hash.
    """
    _, first, ids = _set_ids(sets)
    count = np.diff(first, append=len(sets.row))
    found = []
    for chosen, seats, differences in _seats(count, ids, percent):
        found += _parts(sets.hash, first[chosen], count[chosen], seats, differences, 0)
    return (np.concatenate([x for x, _ in found] or [np.zeros(0, np.uint64)]),
            np.concatenate([x for _, x in found] or [np.zeros(0, np.uint64)]))


def _parts(elements: np.ndarray, first: np.ndarray, count: np.ndarray, ids: np.ndarray,
           differences: np.ndarray, attempt: int) -> list[tuple[np.ndarray, np.ndarray]]:
    if not len(first):
        return []
    owner = np.repeat(np.arange(len(first)), count)
    value = elements[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[owner]]
    if attempt == 8:  # each shingle is a part: always more parts than differences
        return [(mix(value + differences[owner].astype(np.uint64)), ids[owner])]
    parts = np.where(differences == 0, 1, differences + differences // 4 + 2).astype(np.uint64)
    place = (mix(value + np.uint64(attempt)) >> np.uint64(32)) if attempt else value >> np.uint64(16)
    key = (owner.astype(np.uint64) << np.uint64(32)) | (place * parts[owner] >> np.uint64(32))
    weight = mix(value)
    if attempt:
        order = np.argsort(key)
        key, weight = key[order], weight[order]
    begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    holder = (key[begins] >> np.uint64(32)).astype(np.int64)
    signature = mix(np.add.reduceat(weight, begins) + differences[holder].astype(np.uint64))
    held = np.bincount(holder, minlength=len(first))
    few = held <= differences
    fullness = np.minimum(np.diff(begins, append=len(key)), 255).astype(np.uint64)
    order = np.argsort((holder.astype(np.uint64) << np.uint64(40)) | ((np.uint64(255) - fullness) << np.uint64(32))
                       | (signature >> np.uint64(32)))
    place = np.arange(len(order)) - (np.cumsum(held) - held)[holder]  # parts are ordered by holder before and after
    kept = order[place <= differences[holder]]
    found = [(signature[kept], ids[holder[kept]])]
    return found + _parts(elements, first[few], count[few], ids[few], differences[few], attempt + 1)


def _stars(signature: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link all sets with an equal signature to one of them; the first posting of each signature."""
    order = np.argsort(signature, kind="stable")
    signature, ids = signature[order], ids[order]
    begins = np.concatenate([[True], signature[1:] != signature[:-1]])[: len(signature)]
    head = ids[np.flatnonzero(begins)[np.cumsum(begins) - 1]] if len(ids) else ids
    links = np.stack([ids, head], axis=1)[ids != head]
    return signature[begins], ids[begins], np.unique(links, axis=0)


def _signed(size: int, percent: int, buckets: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(hash_words(part.column("text")), size)
                signature, ids, links = _stars(*_signatures(sets, percent))
                bucket = (signature % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                postings = np.stack([signature, ids], axis=1)[order]
                present, starts = np.unique(bucket[order], return_index=True)
                packed = [x.tobytes() for x in np.split(postings, starts[1:])] if len(present) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(present, pa.int32()), pa.array(packed, pa.binary()),
                     pa.array([links.tobytes() if i == 0 else b"" for i in range(len(present))], pa.binary())],
                    ["bucket", "signatures", "links"])
    return sign


def _meet(table: pa.Table) -> pa.Table:
    """Link the sets of one bucket that share a signature."""
    def joined(column: str) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(column).to_pylist()), np.uint64).reshape(-1, 2)

    postings = joined("signatures")
    links = np.concatenate([joined("links"), _stars(postings[:, 0], postings[:, 1])[2]]).view(np.int64)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _searched(percent: int):
    def search(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in block["elements"]]
        head = _connected(len(sets), *linked_pairs(sets, percent))
        ids, linked = block["set_id"].to_numpy(), head != np.arange(len(sets))
        return pd.DataFrame({"a": ids[linked], "b": ids[head[linked]]})
    return search


def _connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions reaches over the pairs."""
    head = np.arange(n)
    while True:
        lower = head.copy()
        np.minimum.at(lower, a, head[b])
        np.minimum.at(lower, b, head[a])
        lower = lower[lower]
        if (lower == head).all():
            return head
        head = lower


def linked_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``sets`` (sorted, distinct) with the required similarity."""
    size = np.array([len(x) for x in sets], np.int64)
    _, element, length = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Lists are numbered from the shortest to the longest, so a sorted set names its short lists first.
    rank = np.empty(len(length), np.int64)
    rank[np.argsort(length, kind="stable")] = np.arange(len(length))
    length = np.sort(length)
    element = rank[element]
    owner = np.repeat(np.arange(len(sets)), size)
    holders = owner[np.argsort(element, kind="stable")]
    ends = np.cumsum(length)
    names = [np.sort(x) for x in np.split(element, np.cumsum(size)[:-1])]

    def merged(lists: np.ndarray) -> np.ndarray:
        lists = lists[length[lists] > 1]
        found = [holders[ends[i] - length[i]: ends[i]] for i in lists]
        return np.bincount(np.concatenate(found), minlength=len(sets)) if found else np.zeros(len(sets), np.int64)

    left, right = [], []
    for x, own in enumerate(names):
        needed = -(-len(own) * percent // 100)
        short, long = own[: len(own) - needed + 1], own[len(own) - needed + 1:]
        overlap = merged(short)
        fits = (100 * np.minimum(size, len(own)) >= percent * np.maximum(size, len(own)))
        fits[: x + 1] = False
        partners = np.flatnonzero((overlap > 0) & fits)
        if not len(partners):
            continue
        if length[long].sum() < 64 * len(partners) * len(long):
            shared = (overlap + merged(long))[partners]
        else:
            shared = overlap[partners] + [_probe(names[y], long) for y in partners]
        near = partners[100 * shared >= percent * (size[partners] + len(own) - shared)]
        left.append(np.full(len(near), x))
        right.append(near)
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def _probe(names: np.ndarray, lists: np.ndarray) -> int:
    """In how many of the ``lists`` a set occurs, by binary search."""
    at = np.minimum(np.searchsorted(names, lists), len(names) - 1)
    return int((names[at] == lists).sum())
