"""Repair the order of speakers in conversations by weighted interval parsing.

A conversation is well formed if it is empty or an optional system turn is followed by pairs
of a user and an assistant turn. The repair grammar is in Chomsky normal form: the symbol
[p q] stands for turns that lead from state p of that pattern to state q, and [p q] -> [p r] [r q]
for every r. A single turn derives [p q] by an edit, and inserted turns close every symbol. Each
span of turns has one cell per symbol, with the least cost and, among the edits of that
cost, the first in ASCII order. Cells are combined bottom-up by span length. As the pattern is
regular, every split of a span gives the same cell, so neighbouring spans are joined in pairs
and a conversation of any length can be parsed by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigilo.llm.turns import place_turns, turn_token
from vigilo.llm.words import text_slices
from vigilo.session import share

REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5

# Spans of up to 2**8 turns are parsed as one string of turn codes.
_SPAN_BITS = 8
# State reached from a state by the initial of a speaker; conversations may end in 0 and 3.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_STATES = range(4)
_ENDS = (0, 3)
_ORDERLY = ("su", "ua", "au")

_SPAN = pa.struct([("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64()),
                   ("cells", pa.list_(pa.struct([("cost", pa.int64()), ("edits", pa.string())])))])
_SPAN_DDL = "struct<first: string, last: string, illegal: long, cells: array<struct<cost: long, edits: string>>>"

#: A cell for each symbol [p q], at 4 * p + q; None where no edits lead from p to q.
Cells = tuple[tuple[int, str] | None, ...]


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered as in place_turns; a null role or text counts as empty. A turn is blank
    without any character but whitespace, else a duplicate if an earlier turn has its role and
    text, else truncated if it does not end in ``.``, ``!`` or ``?``. Keeping a turn is free unless
    it is truncated; it can be given to the user or assistant, or deleted, which blank turns
    and duplicates must be; empty turns of either speaker can be inserted.

    Columns: ``conv_id``, ``gaps`` (turn numbers missing between the first and last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose speakers don't
    follow one another), ``cost`` and ``audit``: the initials of Keep, Rerole, Delete and
    Insert in order. Conversations listed in ``conversations`` that have no turn get zeros and an
    empty audit.
    """
    coded = _coded_turns(turns)
    counts = coded.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *[F.sum((F.col("fault") == fault).cast("long")).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    in_order = F.sort_array(F.collect_list(F.struct("place", "code")))
    pieces = (coded.groupBy("conv_id", F.shiftright(F.col("place") - 1, _SPAN_BITS).alias("piece"))
              .agg(F.array_join(F.transform(in_order, lambda t: t["code"]), "").alias("codes")))
    spans = share(pieces.select("conv_id", "piece", F.arrow_udf(_parse_spans, _SPAN_DDL)("codes").alias("span")))
    most = spans.agg(F.max("piece")).first()[0] or 0
    join = F.arrow_udf(_join_spans, _SPAN_DDL)
    while most:
        spans = (spans.groupBy("conv_id", F.shiftright("piece", 1).alias("piece"))
                 .agg(F.min_by("span", "piece").alias("left"), F.max_by("span", "piece").alias("right"), F.count("*").alias("n"))
                 .select("conv_id", "piece", join("left", F.when(F.col("n") == 2, F.col("right"))).alias("span")))
        most //= 2
    whole = F.array_min(F.filter(F.array(*[F.get("span.cells", F.lit(end)) for end in _ENDS]), lambda c: c.isNotNull()))
    repaired = spans.select("conv_id", F.col("span.illegal").alias("illegal"), whole.alias("best"))
    known = conversations if conversations is not None else turns.where("conv_id IS NOT NULL")
    return (known.select("conv_id").distinct().join(counts, "conv_id", "left").join(repaired, "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
                "gaps", "blank", "duplicate", "truncated", "illegal")],
                F.coalesce("best.cost", F.lit(0)).cast("long").alias("cost"),
                F.coalesce("best.edits", F.lit("")).alias("audit")))


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns as ``conv_id, place, role, text, edit``, ``place`` counting from 1."""
    edits = plans.select("conv_id", "audit").mapInArrow(
        _list_edits, f"conv_id {dict(plans.dtypes)['conv_id']}, old_place long, place long, edit string, role string")
    placed = place_turns(turns.select("conv_id", "turn", "role", "text")).select(
        "conv_id", F.col("place").alias("old_place"), "token")
    # Turns that repeat an earlier one are always deleted, so any copy has the text of the one kept.
    texts = turns.where("conv_id IS NOT NULL").select(
        "conv_id", turn_token().alias("token"), F.coalesce("role", F.lit("")).alias("own_role"),
        F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["conv_id", "token"])
    kept = (edits.join(placed, ["conv_id", "old_place"]).join(texts, ["conv_id", "token"])
            .select("conv_id", "place", F.coalesce("role", "own_role").alias("role"), "text", "edit"))
    inserted = edits.where("edit = 'I'").select("conv_id", "place", "role", F.lit("").alias("text"), "edit")
    return kept.unionByName(inserted)


def _coded_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, place, fault`` and ``code``: the speaker's initial, in capitals if truncated.

    Turns that must be deleted have a digit in place of the initial.
    """
    text = F.coalesce("text", F.lit(""))
    flagged = turns.select(
        "conv_id", "turn", "role", "text", (~F.regexp_like(text, F.lit(r"[^ \t-\r]"))).alias("is_blank"),
        (~F.regexp_like(text, F.lit(r"[.!?][ \t-\r]*\z"))).alias("is_cut"))
    copies = Window.partitionBy("conv_id", "token").orderBy("place")
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    speaker = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (place_turns(flagged).withColumn("speaker", speaker).drop("text", "role")
            .withColumn("fault", F.when(F.col("is_blank"), "blank").when(F.row_number().over(copies) > 1, "duplicate")
                        .when(F.col("is_cut"), "truncated").otherwise("none"))
            .select("conv_id", "turn", "place", "fault",
                    F.when(F.col("fault").isin("blank", "duplicate"), F.translate("speaker", "osua", "0123"))
                    .when(F.col("fault") == "truncated", F.upper("speaker")).otherwise(F.col("speaker")).alias("code")))


def _join(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans together."""
    joined: list[tuple[int, str] | None] = []
    for p in _STATES:
        for q in _STATES:
            ways = [(a[0] + b[0], a[1] + b[1]) for r in _STATES
                    if (a := left[4 * p + r]) is not None and (b := right[4 * r + q]) is not None]
            joined.append(min(ways, default=None))
    return tuple(joined)


def _insertions() -> Cells:
    """Cells of a span without turns: nothing, or the fewest insertions that lead from p to q."""
    cells: list[tuple[int, str] | None] = [(0, "") if p == q else None for p in _STATES for q in _STATES]
    steps = tuple(min([c for c in (cells[4 * p + q], *((INSERT, "I") for s in "ua" if _NEXT.get((p, s)) == q)) if c is not None],
                      default=None) for p in _STATES for q in _STATES)
    closed: Cells = steps
    for _ in _STATES:
        closed = _join(closed, steps)
    return closed


_INSERTED = _insertions()


@lru_cache(None)
def _turn_cells(code: str) -> Cells:
    cells = [(DELETE, "D") if p == q else None for p in _STATES for q in _STATES]
    if not code.isdigit():
        extra = KEEP_TRUNCATED if code.isupper() else 0
        for (p, speaker), q in _NEXT.items():
            ways = [cells[4 * p + q]] + [(extra, "K")] * (speaker == code.lower()) + [(extra + REROLE, "R")] * (speaker != "s")
            cells[4 * p + q] = min([w for w in ways if w is not None], default=None)
    return _join(_join(_INSERTED, tuple(cells)), _INSERTED)


@lru_cache(100_000)
def _parse(codes: str) -> Cells:
    """Cells of a string of turn codes, spans of 1, 2, 4, ... turns after one another."""
    spans = [_turn_cells(c) for c in codes]
    while len(spans) > 1:
        pairs = [_join(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)]
        spans = pairs + spans[2 * len(pairs):]
    return spans[0]


def _parse_spans(codes: pa.Array) -> pa.Array:
    return pa.array([_span(c) for c in codes.to_pylist()], _SPAN)


def _span(codes: str) -> dict:
    speakers = codes.lower().translate(str.maketrans("0123", "osua"))
    illegal = sum(a + b not in _ORDERLY for a, b in zip(speakers, speakers[1:], strict=False))
    return _as_struct(speakers[0], speakers[-1], illegal, _parse(codes))


def _join_spans(left: pa.Array, right: pa.Array) -> pa.Array:
    joined = []
    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
        if b is not None:
            border = a["last"] + b["first"] not in _ORDERLY
            a = _as_struct(a["first"], b["last"], a["illegal"] + b["illegal"] + border, _join(_from_struct(a), _from_struct(b)))
        joined.append(a)
    return pa.array(joined, _SPAN)


def _as_struct(first: str, last: str, illegal: int, cells: Cells) -> dict:
    return {"first": first, "last": last, "illegal": illegal,
            "cells": [c and {"cost": c[0], "edits": c[1]} for c in cells]}


def _from_struct(span: dict) -> Cells:
    return tuple(c and (c["cost"], c["edits"]) for c in span["cells"])


def _list_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every edit but deletions, with the turn's old and new place.

    The speakers of changed and inserted turns alternate; an odd number of turns begins with
    a system turn.
    """
    for batch in batches:
        for part in text_slices(batch, "audit"):
            audits = part.column("audit").to_pylist()
            edits = np.frombuffer("".join(audits).encode(), "S1")
            lengths = np.array([len(a) for a in audits])
            owner, begins = np.repeat(np.arange(len(audits)), lengths), np.cumsum(lengths) - lengths

            def counted(which: np.ndarray) -> np.ndarray:
                """How many edits up to each one are so, within its conversation."""
                total = np.concatenate([[0], np.cumsum(which)])
                return total[1:] - total[begins][owner]

            old, new = counted(edits != b"I"), counted(edits != b"D")
            turns = np.bincount(owner, weights=edits != b"D", minlength=len(audits)).astype(np.int64)
            stays = np.flatnonzero(edits != b"D")
            edit = edits[stays].astype("U1")
            speaker = np.where((new - turns[owner] % 2)[stays] % 2 == 1, "user", "assistant")
            yield pa.RecordBatch.from_arrays([
                part.column("conv_id").take(pa.array(owner[stays])),
                pa.array(old[stays], pa.int64(), mask=edit == "I"), pa.array(new[stays], pa.int64()),
                pa.array(edit.tolist(), pa.string()), pa.array(speaker.tolist(), pa.string(), mask=edit == "K"),
            ], ["conv_id", "old_place", "place", "edit", "role"])
