"""Language identification by prediction by partial matching (PPM) over bytes.

Each language has a tree of byte contexts with the counts of the byte that followed. The
code length of a text is what a PPM coder with these frozen counts would need: the longest
known context predicts each byte, an escape to the next shorter context pays for bytes it
has not seen, and the last resort is an even chance for every byte. The language with the
shortest code wins.

All languages share one walk through the contexts: the model holds, for every context and
next byte, the exact cost in bits under each language, so scoring is a few table lookups
per byte on whole Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Bytes of context a prediction can use.
DEPTH = 3
# The training texts of a language are counted in so many groups.
_COUNT_GROUPS = 8
#: Texts are scored in pieces of so many bytes.
_PIECE = 1 << 18

UNDETERMINED = "und"

# Letters count in lower case; every other ASCII character counts as a blank.
_FOLDED = np.array([b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20
                    for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """Context tables of all languages, small enough to send to every executor."""

    languages: list[str]
    codes: np.ndarray  # byte -> symbol
    second: np.ndarray  # (last symbol, the one before) -> context
    third: np.ndarray  # (context of two, the symbol before) -> context
    bits: np.ndarray  # (context, next symbol) -> cost for each language


def learn_languages(labelled: DataFrame, texts_per_language: int = 400,
                    max_contexts: int = 20_000) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows with a null in either are left out.

    At most ``texts_per_language`` distinct whole texts of each language are read, chosen by a
    hash of the text, so that reruns learn the same. ``max_contexts`` bounds the contexts of
    more than one byte; the most frequent ones stay. Without rows there is no language.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(
        "lang", F.xxhash64("text").alias("key"), "text")
    order = Window.partitionBy("lang").orderBy("key")
    chosen = (rows.select("lang", "key").distinct().withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= texts_per_language).select("lang", "key"))
    grams = (rows.join(F.broadcast(chosen), ["lang", "key"], "left_semi")
             .dropDuplicates(["lang", "key"])
             .groupBy("lang", F.pmod("key", F.lit(_COUNT_GROUPS)).alias("part"))
             .applyInArrow(_count_grams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n"))).toArrow()
    return _build(grams, max_contexts)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing columns of these names.

    ``score`` is the probability of the predicted language, all being equally likely before
    the text is read. A null text, a text without any letter, or a model without languages
    gives ``und`` and 0. Only the column ``text`` is read; texts are scored whole.
    """
    # Declared non-deterministic so that a filter on the result doesn't score every text again.
    guess = F.arrow_udf(_scorer(docs.sparkSession.sparkContext.broadcast(model)),
                        "struct<lang: string, score: double>").asNondeterministic()
    known = has_letter() & F.lit(bool(model.languages))
    packed = docs.select(F.struct("*").alias("doc"), known.alias("known"), guess("text").alias("guess"))
    return packed.select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score")],
        F.when(F.col("known"), F.col("guess.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("known"), F.col("guess.score")).otherwise(0.0).alias("score"))


def has_letter() -> F.Column:
    """Whether the column ``text`` has a letter, without which it is in no language."""
    return F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Folded bytes of all texts, piece by piece: the text of each, and four columns of bytes.

    Column 0 holds the byte itself and column i the one i places before, a blank where the
    text had not begun.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for start in range(int(at[0]), int(at[-1]), _PIECE):
        stop = min(start + _PIECE, int(at[-1]))
        text = np.searchsorted(at, np.arange(start, stop), side="right") - 1
        begun = np.arange(start, stop) - at[text]
        columns = [_FOLDED[raw[start:stop]]]
        for back in range(1, DEPTH + 1):
            before = np.full(stop - start, 0x20, np.uint8)
            there = begun >= back
            before[there] = _FOLDED[raw[np.flatnonzero(there) + start - back]]
            columns.append(before)
        yield text, columns


def _count_grams(texts: pa.Table) -> pa.Table:
    """Count every byte with the three before it, packed into one integer, in texts of one language."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for batch in texts.to_batches():
        for _, columns in _pieces(batch.column("text")):
            found.append(np.unique(sum(columns[i].astype(np.int64) << (8 * i) for i in range(DEPTH + 1)), return_counts=True))
    each, times = (np.concatenate(column) for column in zip(*found, strict=True))
    grams, place = np.unique(each, return_inverse=True)
    n = np.bincount(place, weights=times, minlength=len(grams)).astype(np.int64)
    return pa.table({"lang": pa.array([texts["lang"][0].as_py()] * len(grams), pa.string()), "gram": grams, "n": n})


def _build(grams: pa.Table, max_contexts: int) -> LanguageModel:
    languages, lang = np.unique(np.array(grams["lang"].to_pylist(), dtype=str), return_inverse=True)
    gram, n = grams["gram"].to_numpy(), grams["n"].to_numpy().astype(np.float64)
    seen = np.unique(gram & 0xFF)
    codes = np.full(256, len(seen), np.int64)  # all bytes never seen are one symbol
    codes[seen] = np.arange(len(seen))
    size, n_lang = len(seen) + 1, len(languages)
    symbol = [codes[(gram >> (8 * i)) & 0xFF] for i in range(DEPTH + 1)]

    # Contexts of one symbol are numbered by it. Longer ones follow, the most frequent first;
    # what is no context leads to the longest shorter one.
    second = np.repeat(np.arange(size), size)
    pair = symbol[1] * size + symbol[2]
    kept = _frequent(pair, n, max_contexts // 4)
    second[kept] = size + np.arange(len(kept))
    n_two = size + len(kept)
    third = np.repeat(np.arange(n_two), size)
    triple = second[pair] * size + symbol[3]
    deep = second[pair] >= size
    kept = _frequent(triple[deep], n[deep], max_contexts - max_contexts // 4)
    third[kept] = n_two + np.arange(len(kept))
    total = n_two + len(kept)

    parent = np.empty(total, np.int64)
    parent[second[second >= size]] = np.flatnonzero(second >= size) // size
    parent[third[third >= n_two]] = np.flatnonzero(third >= n_two) // size

    def counts(context: np.ndarray, contexts: int) -> np.ndarray:
        found = np.zeros((contexts, size, n_lang))
        np.add.at(found, (context, symbol[0], lang), n)
        return found

    even = np.full((1, size, n_lang), 1 / 256)
    root = _with_escapes(counts(np.zeros(len(gram), np.int64), 1), even)
    chance = np.empty((total, size, n_lang))
    chance[:size] = _with_escapes(counts(symbol[1], size), root)
    chance[size:n_two] = _with_escapes(counts(second[pair], n_two)[size:], chance[parent[size:n_two]])
    chance[n_two:] = _with_escapes(counts(third[triple], total)[n_two:], chance[parent[n_two:]])
    bits = -np.log2(chance).astype(np.float32).reshape(total * size, n_lang)
    return LanguageModel(languages.tolist(), codes, second, third, bits)


def _frequent(context: np.ndarray, n: np.ndarray, most: int) -> np.ndarray:
    """The contexts with the highest counts, in order of their number."""
    found, place = np.unique(context, return_inverse=True)
    total = np.bincount(place, weights=n, minlength=len(found))
    return np.sort(found[np.argsort(-total, kind="stable")[:most]])


def _with_escapes(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chance of each symbol; an escape is as likely as the context has distinct successors."""
    total, distinct = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    every = np.maximum(total + distinct, 1)
    escaped = np.where(total > 0, distinct / every, 1.0) * shorter
    return np.where(counts > 0, counts / every, escaped)


def _scorer(shared):
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        size = int(model.codes.max()) + 1
        total = np.zeros((len(texts), max(len(model.languages), 1)))
        for text, columns in _pieces(texts) if model.languages else ():
            now, last, before, first = (model.codes[c] for c in columns)
            context = model.third[model.second[last * size + before] * size + first]
            begins = np.flatnonzero(np.diff(text, prepend=-1))
            total[text[begins]] += np.add.reduceat(model.bits[context * size + now], begins,
                                                   axis=0, dtype=np.float64)
        best = total.argmin(axis=1)
        odds = np.exp2(total.min(axis=1, keepdims=True) - total)
        names = np.array(model.languages or [UNDETERMINED], dtype=object)
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(1 / odds.sum(axis=1))], ["lang", "score"])
    return score
