"""Token-set similarity of two strings, scored in Arrow batches on the executors.

score(a, b): split both on whitespace into token sets A and B; 0 if either is empty.
I = the common tokens sorted and joined by spaces, DA = A - B and DB = B - A likewise.
If I is non-empty and DA or DB is empty the score is 100. Otherwise it is the largest of
r(I, IA), r(I, IB), r(IA, IB) with IA = trim(I + ' ' + DA), IB = trim(I + ' ' + DB) and
r(x, y) = 200 * LCS(x, y) / (len(x) + len(y)), LCS being the longest common subsequence.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Executor-side Python of this module travels with each task (pickled by value), so
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lcs_length(a: str, b: str) -> int:
    """Longest common subsequence length, bit-parallel over the characters of ``a``."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio(x: str, y: str) -> float:
    total = len(x) + len(y)
    if total == 0:
        return 0.0
    return 200.0 * lcs_length(x, y) / total


def token_set_score(a: str | None, b: str | None) -> float:
    """Token-set similarity in [0, 100]; see the module description."""
    ta = set((a or "").split())
    tb = set((b or "").split())
    if not ta or not tb:
        return 0.0
    inter = " ".join(sorted(ta & tb))
    da = " ".join(sorted(ta - tb))
    db = " ".join(sorted(tb - ta))
    if inter and (not da or not db):
        return 100.0
    ia = f"{inter} {da}".strip()
    ib = f"{inter} {db}".strip()
    return max(ratio(inter, ia), ratio(inter, ib), ratio(ia, ib))


def _score_pairs(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([token_set_score(x, y) for x, y in zip(a, b)], dtype="float64")


# Declared non-deterministic only so the optimizer never moves a filter on the score below
# the filters that pick candidate pairs: the scorer must see survivors, not every pair.
_score_batch = pandas_udf(_score_pairs, T.DoubleType()).asNondeterministic()


def token_set_similarity(a: Column | str, b: Column | str) -> Column:
    """Column form of ``token_set_score``, evaluated per Arrow batch of candidate pairs."""
    return _score_batch(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b)


def tokens(c: Column) -> Column:
    """Distinct whitespace tokens of a string column."""
    return F.array_distinct(F.filter(F.split(c, r"\s+"), lambda t: t != ""))


class Texts:
    """Non-empty texts, shortest first, whose common subsequences with one string are measured all at once."""

    def __init__(self, texts: Sequence[str]):
        self.sizes = np.array([len(t) for t in texts])
        chars, codes = np.unique(np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), return_inverse=True)
        self.codes = {chr(c): i for i, c in enumerate(chars)}
        starts = np.cumsum(self.sizes) - self.sizes
        longer = np.searchsorted(self.sizes, np.arange(self.sizes[-1]), "right")
        #: The characters at each place, of the texts that are long enough to have one there.
        self.columns = [codes[starts[first:] + place] for place, first in enumerate(longer)]
        bits = np.left_shift(np.uint64(1), (chars % 64).astype(np.uint64))
        #: One bit for each character (or a few that share it) that a text has.
        self.chars = np.bitwise_or.reduceat(bits[codes], starts)

    def lcs(self, text: str, rows: np.ndarray) -> np.ndarray:
        """``lcs_length`` of ``text`` and each of the ``rows``, which ascend."""
        masks = np.zeros((len(text) // 64 + 1, len(self.codes)), np.uint64)
        for i, ch in enumerate(text):
            if ch in self.codes:
                masks[i // 64, self.codes[ch]] |= np.uint64(1 << i % 64)
        state = np.full((len(masks), len(rows)), ~np.uint64(0))
        longer = np.searchsorted(self.sizes[rows], np.arange(self.sizes[rows[-1]]), "right")
        for column, first in zip(self.columns, longer):
            codes = column[rows[first:] - (len(self.sizes) - len(column))]
            carry = np.uint64(0)
            for mask, word in zip(masks, state):
                rest = word[first:]
                met = rest & mask[codes]
                total = rest + met
                if len(masks) > 1:
                    over = total < rest
                    total += carry
                    carry = (over | (total < carry)).astype(np.uint64)
                np.bitwise_or(total, rest - met, out=rest)
        return np.bitwise_count(~state).sum(axis=0, dtype=np.int64)


class Entries:
    """A block of vocabulary entries to find the best matches of many searches in.

    ``texts`` are compared, equal scores are ordered by ``terms``. Entries without a token never match.
    """

    def __init__(self, terms: Sequence[str], texts: Sequence[str]):
        known = [(" ".join(sorted(tokens)), tokens, term) for term, tokens in zip(terms, (set(t.split()) for t in texts)) if tokens]
        known.sort(key=lambda entry: len(entry[0]))
        self.tokens, self.terms = [entry[1] for entry in known], [entry[2] for entry in known]
        self.texts = Texts([entry[0] for entry in known]) if known else None
        self.n_tokens = np.array([len(t) for t in self.tokens])
        self.order = np.argsort(np.array(sorted(range(len(known)), key=self.terms.__getitem__), int))
        self.holders = defaultdict(list)
        for row, tokens in enumerate(self.tokens):
            for token in tokens:
                self.holders[token].append(row)
        self._rests: dict[frozenset, tuple[np.ndarray, Texts]] = {}

    def _without(self, common: frozenset) -> tuple[np.ndarray, Texts]:
        """The texts of all entries with more than the ``common`` tokens, without these, and each entry's place there."""
        if common not in self._rests:
            rarest = min((self.holders[t] for t in common), key=len)
            rests = sorted(((" ".join(sorted(self.tokens[row] - common)), row) for row in rarest if common < self.tokens[row]),
                           key=lambda rest: len(rest[0]))
            places = np.zeros(len(self.tokens), int)
            places[[row for _, row in rests]] = np.arange(len(rests))
            self._rests[common] = places, Texts([text for text, _ in rests])
        return self._rests[common]

    def best(self, search: str, k: int, floor: float) -> list[tuple[str, float]]:
        """The k best (term, score) that score ``floor`` or more, as ``token_set_score`` scores them.

        Lengths and characters bound each score, so that few entries are compared in full.
        """
        asked = set(search.split())
        if not asked or not self.terms:
            return []
        text, sizes = " ".join(sorted(asked)), self.texts.sizes
        mine = np.bitwise_or.reduce([np.uint64(1 << ord(ch) % 64) for ch in text])
        same = np.minimum(len(text) - np.bitwise_count(mine & ~self.texts.chars).astype(int),
                          sizes - np.bitwise_count(self.texts.chars & ~mine))
        bound = 200.0 * same / (sizes + len(text))
        scores = np.full(len(sizes), -1.0)

        def raised() -> float:
            known = scores[scores >= 0]
            return max(floor, np.partition(known, -k)[-k]) if len(known) >= k else floor

        holders = [self.holders[t] for t in asked if t in self.holders]
        if holders:
            rows, n = np.unique(np.concatenate(holders), return_counts=True)
            bound[rows] = -1.0
            whole = (n == len(asked)) | (n == self.n_tokens[rows])
            scores[rows[whole]] = 100.0
            most = 200.0 * same[rows] / (same[rows] + np.minimum(sizes[rows], len(text)))
            groups = defaultdict(list)
            for row in rows[~whole & (most >= raised())]:
                groups[frozenset(asked & self.tokens[row])].append(row)
            for common, members in groups.items():
                places, rests = self._without(common)
                members = np.array(sorted(members, key=places.__getitem__))
                size = len(" ".join(common))
                both = size + 1 + rests.lcs(" ".join(sorted(asked - common)), places[members])
                scores[members] = np.maximum(200.0 * both / (len(text) + sizes[members]),
                                             200.0 * size / (size + np.minimum(sizes[members], len(text))))
        # The likeliest entries come first: their scores rule most others out.
        likely = np.sort(np.argpartition(bound, -4 * k)[-4 * k:]) if len(bound) > 4 * k else np.arange(len(bound))
        for rows in (likely, None):
            rows = np.arange(len(bound)) if rows is None else rows
            rows = rows[(bound[rows] >= max(0.0, raised())) & (scores[rows] < 0)]
            if len(rows):
                scores[rows] = 200.0 * self.texts.lcs(text, rows) / (sizes[rows] + len(text))
        found = np.flatnonzero(scores >= max(0.0, raised()))
        found = found[np.lexsort((self.order[found], -scores[found]))][:k]
        return [(self.terms[row], float(scores[row])) for row in found]


def best_entries(k: int, threshold: float):
    """For ``mapInPandas``: the k best (q, term, score) of each block of searches in each block of entries."""

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floors: dict[str, float] = {}
        for batch in batches:
            for searches, terms, texts in zip(batch["searches"], batch["terms"], batch["texts"]):
                entries, found = Entries(terms, texts), []
                for search in searches:
                    best = entries.best(search, k, floors.get(search, threshold))
                    if len(best) == k:
                        floors[search] = best[-1][1]
                    found += [(search, *match) for match in best]
                yield pd.DataFrame(found, columns=["q", "term", "score"])

    return match
