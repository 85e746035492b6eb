"""Operators on whole corpora, against brute force and on odd rows made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigilo.llm import curriculum, line_templates, set_join, sketches, tables, virtual_slots
from vigilo.llm.components import connected_components
from vigilo.llm.words import Words


def _brute_force_classes(rows, size, percent):
    """Compare all pairs of sets and follow the links."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        whole = {tuple(words)} if words else set()
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or whole)
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = [[d for (d, _), h in zip(rows, group) if h == g and d is not None] for g in group]
    return sorted(((d, len(s), min(i, default=None) if s else d) for (d, _), s, i in zip(rows, sets, ids)), key=str)


@pytest.mark.parametrize("folder, size, percent", [("tiny", 4, 85), ("odd", 5, 80)])
def test_classes_equal_brute_force(spark, request, folder, size, percent):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet").where("length(text) < 3000 OR text IS NULL")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    found = set_join.near_duplicate_classes(docs, size, percent).collect()
    assert sorted(map(tuple, found), key=str) == _brute_force_classes(rows, size, percent)


@pytest.mark.parametrize("near_copies, broadcast_rows", [(2, 500_000), (14, 500_000), (14, 0)])
def test_large_families_are_cut_without_losing_links(spark, monkeypatch, near_copies, broadcast_rows):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    # Made-up near copies: each differs from the next in one word of forty, a chain if there are many.
    monkeypatch.setattr(set_join, "BLOCK_SHINGLES", 120)
    words = [f"w{i}" for i in range(40)]
    rows = [(20 + i, " ".join([*words, f"y{i}"])) for i in range(12)]
    for i in range(near_copies):
        words[i * 2] = f"x{i}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = set_join.near_duplicate_classes(docs, 1, 90).collect()
    assert sorted(map(tuple, found), key=str) == _brute_force_classes(rows, 1, 90)


def test_a_common_phrase_makes_no_candidates():
    rng = np.random.default_rng(3)
    texts = [np.sort(np.append(rng.integers(1, 1 << 48, 199, dtype=np.uint64), np.uint64(1 << 40))) for _ in range(400)]
    sets = Words(np.repeat(np.arange(400), 200), np.concatenate(texts))
    signature, _ = set_join._signatures(sets, 80)
    assert len(np.unique(signature)) == len(signature)


def test_sets_with_all_allowed_differences_meet():
    rng = np.random.default_rng(4)
    for size in [1, 4, 5, 9, 10, 40, 41, 300]:
        for _ in range(30):
            whole = np.unique(rng.integers(0, 1 << 48, size, dtype=np.uint64))
            part = np.sort(rng.permutation(whole)[: -(-size * 80 // 100)])
            signature, seats = set_join._signatures(Words(np.repeat([0, 1], [len(whole), len(part)]), np.concatenate([whole, part])), 80)
            _, _, links = set_join._stars(signature, seats)
            assert len(links) or len(part) == size


@pytest.mark.parametrize("broadcast_rows", [0, 500_000])
def test_one_row_of_each_group_stays(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    text = "a b c d e f g h i j"
    rows = [(3, text, 1), (2, text.upper(), 2), (2, text.upper(), 2), (2, "something else entirely here now", 3),
            (None, None, 4), (5, None, 5), (5, "", 6), (None, text, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id int")
    kept = set_join.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r["set_id"] for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert set_join.keep_one_per_class(docs.where("false")).count() == 0


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 0 for i in range(21)}, 30: 30, 31: 30}


def test_mix_meets_targets(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    placed = curriculum.place_documents(docs)
    sources = placed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                           F.sum("size").alias("size"), F.max(F.try_divide("taken", "size")).alias("most"))
    rows = sources.collect()
    assert all(abs(r["taken"] - r["target"]) <= 1 and (r["most"] or 0) <= 3 for r in rows)
    assert abs(sum(r["target"] for r in rows) - sum(r["size"] for r in rows)) < 1
    assert sorted(map(str, placed.collect())) == sorted(map(str, curriculum.place_documents(docs).collect()))


def test_small_sources_are_read_three_times_at_most(spark):
    rows = [(1, "a", "w " * 10, 0), (2, "b", "w " * 10, 0), (3, "c", "w " * 1000, 0), (4, None, None, 0), (5, "b", " ", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, position int")
    placed = {r["doc_id"]: r for r in curriculum.place_documents(docs, [(1.0, 1.0)]).collect()}
    assert [placed[i]["taken"] for i in range(1, 6)] == [30, 30, 960, 0, 0]
    corpus = curriculum.mixed_corpus(docs, [(1.0, 1.0)])
    assert corpus.columns == docs.columns
    assert sorted(r["doc_id"] for r in corpus.collect()) == [1, 1, 1, 2, 2, 2, 3]
    assert curriculum.mixed_corpus(docs.where("false")).count() == 0


def test_later_weight_means_later_place(spark):
    docs = spark.createDataFrame([(i, s, "w w w") for i, s in enumerate("ab" * 200)], "doc_id long, source string, text string")
    placed = curriculum.place_documents(docs, [(2.0, 0.0), (0.0, 2.0)])
    mean = {r["source"]: r["p"] for r in placed.groupBy("source").agg(F.avg("position").alias("p")).collect()}
    assert abs(mean["a"] - 1 / 3) < 0.01 and abs(mean["b"] - 2 / 3) < 0.01


def test_shards_are_even_and_gapless(spark, odd, scratch):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("shard", F.lit("old"))
    rows = virtual_slots.shard_rows(docs, 5, f"{scratch}/map").collect()
    sizes, slots = [0] * 5, [[] for _ in range(5)]
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == docs.count() and max(sizes) < 1.01 * min(sizes)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    grown = virtual_slots.shard_documents(docs, 6, f"{scratch}/map")
    assert grown.columns == docs.columns and grown.select("shard").distinct().count() == 6
    before, after = (virtual_slots.load_map(spark, f"{scratch}/map", v) for v in (1, 2))
    moved = before.join(after, "virtual_slot").where(before["shard"] != after["shard"])
    assert {r[0] for r in moved.select(after["shard"]).distinct().collect()} == {5}


def test_fingerprints_merge_and_compare(spark):
    one, other = " ".join(f"a{i}" for i in range(900)), " ".join(f"b{i}" for i in range(300))
    made = spark.createDataFrame([(one, other, f"{one} {other}")], "one string, other string, both string").select(
        *[sketches.fingerprint(F.col(c)).alias(c) for c in ("one", "other", "both")])
    row = made.select(sketches.containment(F.col("other"), F.col("both")), sketches.likeness(F.col("one"), F.col("both")),
                      sketches.containment(sketches.merged(F.col("one"), F.col("other")), F.col("both")),
                      sketches.likeness(F.col("one"), F.col("other"))).first()
    assert row[0] == 1 and abs(row[1] - 0.75) < 0.1 and row[2] == 1 and row[3] == 0


def test_edited_texts_are_exact(spark):
    rows = [(4, "abcdefgh"), (9, "é" * 5), (1, None), (7, "xy"), (7, "xy"), (12, "0123456789ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sketches.compare_with_edits(docs).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["edited"]) for r in found] == [
        (1, ""), (4, "abcdefxy"), (7, "xy"), (7, "xy"), (9, "éééé0"), (12, "012345678")]


def test_recurring_lines_go_and_the_first_stays(spark):
    notice = "This work was released under licence number {} by its many kind authors"
    rows = [(1, "own words here\n" + notice.format(1)), (2, notice.format(22) + "\nmore of my own"), (3, None), (4, ""),
            (5, notice.format(3).replace("kind", "good") + "\n" + notice.format(4)), (6, "twice the same line in here ok yes\n" * 2)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, place int")
    found = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("more of my own", 1), 3: (None, 0), 4: ("", 0), 5: ("", 2), 6: (rows[5][1], 0)}


def test_lines_recur_whatever_whitespace_separates_their_tokens(spark):
    line = "all rights reserved by the owners of this site since 1999"
    rows = [(1, line), (2, line.replace(" ", "\t")), (3, line.replace(" by ", "  by ") + "\r"), (4, "\t" + line)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_dropped"] for r in found} == {1: 0, 2: 1, 3: 1, 4: 1}


def test_sentences_recur_inside_different_lines(spark):
    shared = "The quick survey of the northern lakes was finished in late autumn."
    rows = [(1, f"Nobody knew. {shared} It rained."), (2, f"{shared} Then we all went home\nnext  line. "),
            (3, f"before\nA first word! {shared}"), (4, shared)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found} == {
        1: (rows[0][1], 1, 0), 2: ("Then we all went home\nnext  line. ", 2, 0), 3: ("before\nA first word!", 2, 0),
        4: ("", 1, 1)}


def test_a_sentence_stays_once_though_its_line_is_like_another(spark):
    line = "We met at the old harbour early in the morning and talked. {} Later on we all took the last train back home together."
    rows = [(1, line.format("Rain fell.")), (2, line.format("Snow fell.")), (3, "Snow fell."), (4, line.format("Rain fell."))]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"),
                                                least_tokens=2, short_documents=2).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: rows[0][1], 2: "Snow fell.", 3: "", 4: ""}


def test_short_lines_vary_in_one_token_if_many_documents_have_them(spark):
    # Made-up log lines.
    names = ["alice", "bob", "carol", "dan", "erin", "frank", "grace", "heidi", "ivan", "judy"]
    rows = [(i, f"User {name} logged in from Berlin") for i, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    dropped = {r["doc_id"]: r["n_dropped"] for r in line_templates.drop_recurring_lines(docs).collect()}
    assert dropped == {i: int(i > 0) for i in range(10)}
    assert all(r["n_dropped"] == 0 for r in line_templates.drop_recurring_lines(docs.where("doc_id < 9")).collect())


def test_passages_unlike_all_others_are_not_compared(spark):
    rows = [(1, "the old mill by the river was sold in 1901"), (2, "the old mill by a river was sold in 1950"),
            (3, "nobody else ever wrote such a line as this one"), (4, "a short line here"), (5, "a short line there")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_key", F.xxhash64("text"))
    for short_documents, kept in ((10, [1, 2]), (2, [1, 2, 4, 5])):
        found = line_templates._passages(docs, 3, 8, short_documents).collect()
        assert sorted(r["doc_id"] for r in found) == kept


def test_recurring_lines_go_from_tables_too_large_for_a_broadcast(spark, monkeypatch):
    line = "all rights reserved by the owners of this site since 1999"
    rows = [(1, line), (2, f"my own\n{line}"), (2, f"my own\n{line}"), (3, "nothing else has this line"), (None, line), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    found = [(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in line_templates.drop_recurring_lines(docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, line, 1, 0), (2, "my own", 2, 1), (2, "my own", 2, 1), (3, rows[3][1], 1, 0), (None, "", 1, 1), (4, None, 0, 0)], key=str)
