"""Operators on conversations against plain models. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from vigilo.llm import prefix_trie, turn_repair, turns

SCHEMA = "conv_id long, turn long, role string, text string, place string"
ODD = [(90, None, "user", "No number.", ""), (90, 0, "user", "No number.", ""), (90, 0, None, None, ""), (90, 5, "tool", "x", ""),
       (91, 1, "system", "", ""), (91, 1, "system", "", ""), (92, 3, "user", "word " * 50_000, ""), (None, 1, "user", "Lost.", "")]


def _conversations(seed: int, longest: int) -> list[tuple]:
    """Random conversations that often begin alike, repeat turns and lack the last full stop."""
    draw = random.Random(seed)
    rows = [(c, t, draw.choice(["user", "assistant", "user", "assistant", "system"]), draw.choice(["Hi there.", "Why", "So be it!", " ", "Yes?"]), "")
            for c in range(40) for t in range(draw.randint(1, longest))]
    return rows + [(c + 50, *rest) for c, *rest in rows if c % 4 == 0] + ODD


def _in_order(rows: list[tuple]) -> dict[int, list[tuple]]:
    def token(role: str, text: str) -> bytes:
        return hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()

    found = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            role, text = role or "", text or ""
            found[conv].append((turn is not None, turn or 0, role, text[:16], token(role, text), text, turn))
    return {c: [(t[-1], t[2], t[5]) for t in sorted(v, key=lambda t: t[:5])] for c, v in found.items()}


def _plain_trie(rows: list[tuple]) -> set[tuple]:
    members, paths = defaultdict(list), {c: [t[1:] for t in v] for c, v in _in_order(rows).items()}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        found.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                   len(children[node]), leaves[node], saved[node]))
    return found


@pytest.mark.parametrize(("piece", "longest"), [(32, 5), (2, 13), (1, 6)])
def test_trie_equals_listing_all_prefixes(spark, monkeypatch, piece, longest):
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    rows = _conversations(piece, longest)
    nodes = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).nodes.drop("name")
    found = [tuple(row) for row in nodes.collect()]
    assert len(found) == len(set(found))
    assert set(found) == _plain_trie(rows)


def test_trie_counts_conversations_without_turns(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi.", "")], SCHEMA)
    trie = prefix_trie.build_trie(prefix_trie.turn_steps(rows), spark.createDataFrame([(0,), (1,)], "conv_id long"))
    found = {tuple(r) for r in trie.nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_leaves").collect()}
    assert found == {(0, 0, None, 2, 1), (1, 1, 0, 1, 1)}
    assert prefix_trie.conversation_trie(rows.limit(0)).nodes.count() == 0


def _cheapest_repair(own: list[tuple]) -> tuple:
    """Faults and the first of the cheapest repairs, searched from the least cost upwards."""
    faults, seen = [], set()
    for _, role, text in own:
        text_end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not text_end else "duplicate" if (role, text) in seen else "truncated" if text_end not in ".!?" else "")
        seen.add((role, text))
    numbers = [t[0] for t in own if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:], strict=False))
    follow = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    queue, done = [(0, "", 0, 0, ())], set()
    while queue:
        cost, audit, at, state, output = heapq.heappop(queue)
        if at == len(own) and state in (0, 3):
            return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, list(output)
        if (at, state) in done:
            continue
        done.add((at, state))
        ways = [(5, "I", r, "", 0) for r in ("user", "assistant")]
        if at < len(own):
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, state, output))
            if faults[at] in ("", "truncated"):
                extra, role, text = 5 * (faults[at] == "truncated"), *own[at][1:]
                ways += [(extra, "K", role, text, 1)] + [(extra + 1, "R", r, text, 1) for r in ("user", "assistant")]
        for more, edit, role, text, used in ways:
            if (state, role[:1]) in follow:
                heapq.heappush(queue, (cost + more, audit + edit, at + used, follow[state, role[:1]], (*output, f"{role}:{text}")))
    raise AssertionError("every conversation can be repaired")


@pytest.mark.parametrize(("bits", "longest"), [(8, 12), (1, 12), (0, 7)])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, bits, longest):
    monkeypatch.setattr(turn_repair, "_SPAN_BITS", bits)
    rows = _conversations(bits + 10, longest)
    damaged = spark.createDataFrame(rows, SCHEMA)
    plans = turn_repair.plan_repairs(damaged)
    repaired = defaultdict(list)
    for row in turn_repair.apply_repairs(damaged, plans).orderBy("conv_id", "place").collect():
        repaired[row["conv_id"]].append(f"{row['role']}:{row['text']}")
    found = {row["conv_id"]: (*row[1:], repaired[row["conv_id"]]) for row in plans.collect()}
    assert found == {conv: _cheapest_repair(own) for conv, own in _in_order(rows).items()}


def test_repair_of_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_repair.plan_repairs(none).count() == 0
    planned = turn_repair.plan_repairs(none, spark.createDataFrame([(7,)], "conv_id long"))
    assert tuple(planned.first()) == (7, 0, 0, 0, 0, 0, 0, "")
    assert turn_repair.apply_repairs(none, planned).count() == 0


def test_digests_stream_over_batches(spark):
    rows = spark.range(25_000).selectExpr("id % 3 AS k", "id", "CAST(id AS string) AS v")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    try:
        found = dict(turns.ordered_digests(rows, "k", "id", "v", ",").collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {k: hashlib.sha256(",".join(map(str, range(k, 25_000, 3))).encode()).hexdigest() for k in range(3)}
