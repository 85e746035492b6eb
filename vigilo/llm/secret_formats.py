"""Find credentials in texts: by fixed rules, and by formats learned from labelled ones.

The learned part is grammar inference (ALERGIA). The known credentials of one kind form a
prefix tree with counts. States whose outgoing frequencies are statistically compatible are
merged, which turns the tree into a small probabilistic automaton of the kind's format. A
candidate is a credential if some automaton gives it a likelihood per character as high as
it gives to known ones.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigilo.session import share

#: Rules that need no learning: kind, pattern, least length, and the group that the length is of.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 8, 2),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 16, 0),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 32, 0),
)
KINDS = tuple(kind for kind, *_ in RULES)
#: Kind of the spans that only a learned format finds.
LEARNED = "format"

# Long unbroken strings with both letters and digits could be credentials.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_SPANS = "array<struct<kind: string, start: long, end: long, value: string>>"


def find_secrets(docs: DataFrame, examples_per_kind: int = 300, longest_example: int = 256) -> DataFrame:
    """Return ``(doc_id, secrets)`` for every row of ``docs``, reading ``doc_id`` and ``text``.

    ``secrets`` is an array of ``kind, start, end, value, score`` by start. Positions count
    code points, the end is exclusive. ``score`` is the highest mean log2 likelihood per
    character under a learned format, null if there is none. Spans of the RULES are always
    reported; a span of kind ``format`` overlaps none of them.

    The credentials that the rules find in ``docs`` are the labelled examples. Learning takes
    ``examples_per_kind`` distinct ones of up to ``longest_example`` characters, chosen by
    hash. Null and empty texts have no secrets; repeated rows are reported each.
    """
    found = share(docs.select("doc_id", F.arrow_udf(_propose, _SPANS)("text").alias("found")))
    known = (found.select(F.explode("found").alias("s")).select("s.kind", "s.value")
             .where((F.col("kind") != LEARNED) & (F.length("value") <= longest_example)).distinct())
    by_hash = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    examples = (known.withColumn("place", F.row_number().over(by_hash))
                .where(F.col("place") <= examples_per_kind).orderBy("kind", "place").collect())
    values = defaultdict(list)
    for row in examples:
        values[row["kind"]].append(row["value"])
    formats = [SecretFormat(v) for v in values.values() if len(v) >= 5]
    judge = F.arrow_udf(_judge(docs.sparkSession.sparkContext.broadcast(formats)),
                        "array<struct<kind: string, start: long, end: long, value: string, score: double>>")
    empty = F.array().cast("array<struct<kind: string, start: long, end: long, value: string, score: double>>")
    quiet, some = found.where(F.size("found") == 0), found.where(F.size("found") > 0)
    return (some.select("doc_id", judge("found").alias("secrets"))
            .union(quiet.select("doc_id", empty.alias("secrets"))))


def rule_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Spans of all rules as (kind, start, end, value), by start and then rule."""
    spans = []
    for kind, pattern, least, group in RULES:
        spans += [(kind, m.start(), m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _propose(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        spans = rule_spans(text or "")
        for m in _CANDIDATE.finditer(text or ""):
            value = m[0]
            mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
            if mixed and not any(start < m.end() and m.start() < end for _, start, end, _ in spans):
                spans.append((LEARNED, m.start(), m.end(), value))
        rows.append([dict(zip(("kind", "start", "end", "value"), s)) for s in spans])
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                              ("end", pa.int64()), ("value", pa.string())])))


def _judge(shared):
    def judge(found: pa.Array) -> pa.Array:
        rows = []
        for spans in found.to_pylist():
            kept = []
            for span in spans:
                scores = [f.score(span["value"]) for f in shared.value]
                fits = any(s >= f.least for s, f in zip(scores, shared.value))
                if span["kind"] != LEARNED or fits:
                    kept.append({**span, "score": max(scores, default=None)})
            rows.append(sorted(kept, key=lambda s: s["start"]))
        return pa.array(rows, pa.list_(pa.struct([
            ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
            ("value", pa.string()), ("score", pa.float64())])))
    return judge


class _State:
    """A state's visits, how many values end here, and the next state and count by character."""

    __slots__ = ("visits", "ends", "next", "taken")

    def __init__(self) -> None:
        self.visits = self.ends = 0
        self.next: dict[str, _State] = {}
        self.taken: dict[str, int] = {}


class SecretFormat:
    """A probabilistic automaton learned from values of one format."""

    def __init__(self, values: Iterable[str], significance: float = 0.01) -> None:
        values = list(values)
        self._bound = math.sqrt(0.5 * math.log(2 / significance))
        self.start = _prefix_tree(values)
        self.states = self._merge_states()
        self._numbers = {id(state): i for i, state in enumerate(self.states)}
        self._steps = [{c: (self._numbers[id(s)], _log_share(state.taken[c], state)) for c, s in state.next.items()}
                       for state in self.states]
        self._ends = [_log_share(state.ends, state) for state in self.states]
        self._unknown = [_log_share(0, state) for state in self.states]
        del self.start, self.states, self._numbers
        #: Likelihood that a value of this format reaches.
        self.least = min(map(self.score, values)) - 0.1

    def score(self, value: str) -> float:
        """Mean log2 likelihood per character; an unknown character keeps the state."""
        state, total = 0, 0.0
        for c in value:
            after, chance = self._steps[state].get(c, (state, self._unknown[state]))
            total += chance
            state = after
        return (total + self._ends[state]) / (len(value) + 1)

    def _merge_states(self) -> list[_State]:
        settled, frontier = [self.start], [(self.start, c) for c in sorted(self.start.next)]
        while frontier:
            # The most visited state has the surest frequencies.
            frontier.sort(key=lambda edge: edge[0].next[edge[1]].visits)
            parent, c = frontier.pop()
            state = parent.next[c]
            same = next((s for s in settled if self._compatible(s, state)), None)
            if same is None:
                settled.append(state)
            else:
                parent.next[c] = same
                _fold(same, state)
            known = {id(s) for s in settled}
            frontier = [(s, x) for s in settled for x in sorted(s.next) if id(s.next[x]) not in known]
        return settled

    def _compatible(self, one: _State, other: _State) -> bool:
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            limit = self._bound * (a.visits ** -0.5 + b.visits ** -0.5)
            if limit >= 1:  # too few visits to tell them apart, here or further on
                continue
            if abs(a.ends / a.visits - b.ends / b.visits) > limit:
                return False
            for c in a.next.keys() | b.next.keys():
                if abs(a.taken.get(c, 0) / a.visits - b.taken.get(c, 0) / b.visits) > limit:
                    return False
                if c in a.next and c in b.next:
                    pairs.append((a.next[c], b.next[c]))
        return True


def _prefix_tree(values: list[str]) -> _State:
    root = _State()
    for value in values:
        state = root
        state.visits += 1
        for c in value:
            state.taken[c] = state.taken.get(c, 0) + 1
            state = state.next.setdefault(c, _State())
            state.visits += 1
        state.ends += 1
    return root


def _fold(target: _State, source: _State) -> None:
    """Add the counts of a subtree to the state it is merged with, and on along equal paths."""
    pairs = [(target, source)]
    while pairs:
        a, b = pairs.pop()
        a.visits += b.visits
        a.ends += b.ends
        for c, state in b.next.items():
            a.taken[c] = a.taken.get(c, 0) + b.taken[c]
            if c in a.next:
                pairs.append((a.next[c], state))
            else:
                a.next[c] = state


def _log_share(count: int, state: _State) -> float:
    return math.log2((count + 0.01) / (state.visits + 1))
