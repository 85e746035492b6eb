"""Find benchmark items that leaked into documents, by greedy string tiling.

A document and an item that share a run of ``least_words`` words are compared: the longest
run of words that both have and that no earlier tile covers becomes a tile, again and again
until no run of that length is left. Runs are found by Karp-Rabin window hashes. Tiles may
stand in any order, so passages whose sentences were moved are found as well. An item counts
as leaked if its tiles cover enough of its words, both as a share and as a number, since a few
common words in a row are half of a short item. An item too short for a tile is one as a whole.

The items are the fixed side: they are sent to the executors in blocks of bounded size, and
every document is tested against every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.words import PUNCTUATION, Words, hash_words, shingles, text_slices

#: Items sent to the executors at once.
BLOCK_ITEMS = 20_000

_MATCHES = "array<struct<item_id: long, coverage: double, tiles: int>>"


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 5,
               coverage: float = 0.5, least_covered: int = 8) -> DataFrame:
    """Return ``(doc_id, item_id, coverage, tiles)`` for every document and item it contains.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored. Words are runs of letters and digits, in any case. Null texts
    match nothing. Besides the share ``coverage``, tiles cover ``least_covered`` words of the
    item, or all of them if it has fewer. A repeated document or item gives repeated rows.
    """
    found = docs.select("doc_id", _leaks(benchmark, least_words, coverage, least_covered).alias("found"))
    return found.select("doc_id", F.inline("found"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 5,
                      coverage: float = 0.5, least_covered: int = 8) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, with all their columns."""
    packed = docs.select(F.struct("*").alias("doc"), _leaks(benchmark, least_words, coverage, least_covered).alias("found"))
    return packed.where(F.size("found") == 0).select("doc.*")


def _leaks(benchmark: DataFrame, least_words: int, coverage: float, least_covered: int) -> F.Column:
    """The matches of the column ``text`` with all items."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    context = benchmark.sparkSession.sparkContext
    n_blocks = items.count() // BLOCK_ITEMS + 1
    found = []
    for block in range(n_blocks):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        index = ItemIndex(items.where(mine).toArrow(), least_words)
        found.append(F.arrow_udf(_matcher(context.broadcast(index), coverage, least_covered), _MATCHES)("text"))
    return F.concat(*found)


class ItemIndex:
    """The words of some items, and which items hold each window of ``least`` words.

    An item with fewer words is one window of its own size.
    """

    def __init__(self, items: pa.Table, least: int) -> None:
        self.least = least
        self.ids = items["item_id"].to_pylist()
        words = hash_words(items["text"].combine_chunks(), PUNCTUATION)
        ends = np.searchsorted(words.row, np.arange(len(self.ids) + 1))
        self.words = [words.hash[a:b] for a, b in zip(ends[:-1], ends[1:])]
        length = np.diff(ends)
        self.sizes = [least, *np.unique(length[(length > 0) & (length < least)]).tolist()]
        windows = _join([shingles(words, least)] + [
            shingles(Words(words.row[mine], words.hash[mine]), size)
            for size in self.sizes[1:] for mine in [length[words.row] == size]])
        order = np.argsort(windows.hash, kind="stable")
        self.windows, self.holders = windows.hash[order], windows.row[order]
        self.filter = np.zeros(1 << 22, bool)
        self.filter[self.windows >> np.uint64(42)] = True

    def shared_items(self, windows: np.ndarray) -> np.ndarray:
        """Items that hold at least one of the windows."""
        begin = np.searchsorted(self.windows, windows, side="left")
        end = np.searchsorted(self.windows, windows, side="right")
        return np.unique(np.concatenate([self.holders[a:b] for a, b in zip(begin, end)] or [self.holders[:0]]))


def _matcher(shared, coverage: float, least_covered: int):
    def match(texts: pa.Array) -> pa.Array:
        index: ItemIndex = shared.value
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array([x for part in text_slices(batch, "text") for x in _match_texts(part, index, coverage, least_covered)],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()),
                                            ("tiles", pa.int32())])))
    return match


def _match_texts(part: pa.RecordBatch, index: ItemIndex, coverage: float,
                 least_covered: int) -> Iterator[list[dict]]:
    words = hash_words(part.column("text"), PUNCTUATION)
    hits = []
    for size in index.sizes:
        windows = shingles(words, size)
        maybe = np.flatnonzero(index.filter[windows.hash >> np.uint64(42)])
        hits.append(Words(windows.row[maybe], windows.hash[maybe]))
    hits = _join(hits)
    ends = np.searchsorted(words.row, np.arange(part.num_rows + 1))
    hit_ends = np.searchsorted(hits.row, np.arange(part.num_rows + 1))
    for row in range(part.num_rows):
        found = []
        if hit_ends[row] < hit_ends[row + 1]:
            text = words.hash[ends[row]: ends[row + 1]]
            for item in index.shared_items(np.unique(hits.hash[hit_ends[row]: hit_ends[row + 1]])):
                size = len(index.words[item])
                tiles = tile(index.words[item], text, min(index.least, size))
                covered = sum(length for _, _, length in tiles)
                if covered / size >= coverage and covered >= min(least_covered, size):
                    found.append({"item_id": index.ids[item], "coverage": covered / size, "tiles": len(tiles)})
        yield found


def _join(parts: list[Words]) -> Words:
    """All hashes of the parts, by text."""
    row, value = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(row, kind="stable")
    return Words(row[order], value[order])


def tile(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Cover two word sequences with common tiles, as (place in item, place in text, length).

    The longest common run goes first; of equally long ones the first in the item, then in
    the text. No word belongs to two tiles, and no tile has fewer than ``least`` words.
    """
    item_free, text_free = np.ones(len(item), bool), np.ones(len(text), bool)
    at_item, at_text = _common_windows(item, text, least)
    tiles = []
    while len(at_item):
        # Windows that follow each other on one diagonal make up one longer run.
        order = np.lexsort((at_item, at_text - at_item))
        at_item, at_text = at_item[order], at_text[order]
        breaks = (np.diff(at_item) != 1) | (np.diff(at_text) != 1)
        begins = np.concatenate([[0], np.flatnonzero(breaks) + 1])
        length = np.diff(begins, append=len(at_item)) + least - 1
        best = np.lexsort((at_text[begins], at_item[begins], -length))[0]
        i, j, n = int(at_item[begins[best]]), int(at_text[begins[best]]), int(length[best])
        tiles.append((i, j, n))
        item_free[i: i + n] = text_free[j: j + n] = False
        free = _free_windows(item_free, least)[at_item] & _free_windows(text_free, least)[at_text]
        at_item, at_text = at_item[free], at_text[free]
    return tiles


def _common_windows(item: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of equal windows."""
    ours = shingles(Words(np.zeros(len(item), np.int64), item), least).hash
    theirs = shingles(Words(np.zeros(len(text), np.int64), text), least).hash
    order = np.argsort(ours, kind="stable")
    begin = np.searchsorted(ours[order], theirs, side="left")
    count = np.searchsorted(ours[order], theirs, side="right") - begin
    at_text = np.repeat(np.arange(len(theirs)), count)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return order[np.repeat(begin, count) + step], at_text


def _free_windows(free: np.ndarray, least: int) -> np.ndarray:
    taken = np.concatenate([[0], np.cumsum(~free)])
    return taken[least:] == taken[:-least]
