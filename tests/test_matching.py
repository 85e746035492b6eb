"""Matchers agree with brute force over every (search, entry) pair on small made-up inputs."""

from __future__ import annotations

import random

import pytest

from vigilo.functions.similarity import Entries, token_set_score
from vigilo.operators import matching as mt

VOCAB = ["velnoxa", "velnoxatib", "velnoxa 10 mg tablet", "larsara", "larsamab", "rash", "rash pruritic",
         "dizziness", "dizziness postural", "myocardial infarction", "acute myocardial infarction",
         "a", "ab", "b a c", "orvane pharmaceuticals", "zz", "é-pharma", "x y z", "tab"]
QUERIES = ["velnoxa", "velnxoa", "rash", "dizzyness", "heart attack", "a", "tab", "zz top", "q", "pharma",
           "myocardial", "infarction acute"]


def _frames(spark):
    q = spark.createDataFrame([(x,) for x in QUERIES], "q string")
    v = spark.createDataFrame([(x,) for x in VOCAB], "term string")
    return q, v


def test_containment_matches_brute_force(spark):
    q, v = _frames(spark)
    got = sorted(tuple(r) for r in mt.containment_pairs(q, v).collect())
    want = sorted((a, b) for a in QUERIES for b in VOCAB if a and a in b)
    assert got == want


@pytest.mark.parametrize("threshold", [None, 60.0, 80.5, 86.0])
def test_fuzzy_top_matches_brute_force(spark, threshold):
    q, v = _frames(spark)
    k = 5
    got = {(r.q, r.rank): (r.term, round(r.score, 6)) for r in mt.fuzzy_top(q, v, k, threshold).collect()}
    want = {}
    for a in QUERIES:
        scored = [(-token_set_score(a, b), b) for b in VOCAB]
        scored = [(s, b) for s, b in sorted(scored) if threshold is None or -s >= threshold][:k]
        for i, (s, b) in enumerate(scored, 1):
            want[(a, i)] = (b, round(-s, 6))
    assert got == want


def test_fuzzy_top_on_random_vocabulary(spark):
    rnd = random.Random(3)
    letters = "abcdeé "
    vocab = sorted({"".join(rnd.choice(letters) for _ in range(rnd.randint(1, 9))).strip() or "a" for _ in range(60)})
    queries = sorted({"".join(rnd.choice(letters) for _ in range(rnd.randint(1, 8))).strip() or "b" for _ in range(15)})
    q = spark.createDataFrame([(x,) for x in queries], "q string")
    v = spark.createDataFrame([(x,) for x in vocab], "term string")
    got = {(r.q, r.rank): r.term for r in mt.fuzzy_top(q, v, 3).collect()}
    for a in queries:
        best = sorted((-token_set_score(a, b), b) for b in vocab)[:3]
        for i, (_, b) in enumerate(best, 1):
            assert got[(a, i)] == b


@pytest.mark.parametrize("threshold", [80.1, 86.0, 93.0])
def test_near_spellings_are_all_found(spark, threshold):
    """Every pair over the threshold is found, on made-up words and words a few letters away."""
    rnd = random.Random(11)

    def edited(word: str) -> str:
        for _ in range(rnd.randint(0, 4)):
            at = rnd.randrange(len(word) + 1)
            word = word[:at] + rnd.choice(["", "a", "b", " "]) + word[at + rnd.randint(0, 1):]
        return word.strip() or "a"

    words = ["".join(rnd.choice("aabcde") for _ in range(rnd.randint(1, 24))) for _ in range(70)]
    vocab = sorted({edited(w) for w in words for _ in range(4)})
    q = spark.createDataFrame([(w,) for w in sorted(set(words))], "q string")
    v = spark.createDataFrame([(w,) for w in vocab], "term string")
    got = {(r.q, r.term) for r in mt.scored_candidates(q, v, threshold=threshold).collect()}
    want = {(a, b) for a in set(words) for b in vocab if token_set_score(a, b) >= threshold}
    assert len(want) > 100
    assert got == want


@pytest.mark.parametrize("longest", [3, 8, 40])
def test_a_whole_block_is_scored_at_once(longest):
    """The best entries of a block equal those of scoring every pair, also for texts over 64 characters."""
    rnd = random.Random(longest)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, longest))) for _ in range(25)]
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 5))) for _ in range(230)]
    vocab, block = sorted(set(texts[30:])), Entries(sorted(set(texts[30:])), sorted(set(texts[30:])))
    for search in texts[:30]:
        for k, floor in ((1, 0.0), (5, 0.0), (12, 60.0), (12, 86.0)):
            scored = sorted((-token_set_score(search, entry), entry) for entry in vocab)
            assert block.best(search, k, floor) == [(entry, -s) for s, entry in scored if -s >= floor][:k]


def test_few_entries_are_met_per_search(spark):
    """Searches without a common token meet a small part of the vocabulary."""
    rnd = random.Random(5)
    words = sorted({"".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(10)) for _ in range(2000)})
    rows = spark.createDataFrame([(w,) for w in words], "term string")
    profiles = rows.select("term", *mt._profile(rows["term"], "t"))
    searches = rows.limit(100).select(rows["term"].alias("q"))
    near = mt._near_pairs(searches.select("q", *mt._profile(searches["q"], "q")), profiles, "q", "term", 86.0)
    assert near.count() < 100 * 2000 / 100


def test_reaction_search_scores(spark):
    vocab = spark.createDataFrame([(x,) for x in ["Rash", "Rash pruritic", "Urticaria", "Erythema", "Nausea",
                                                  "Dizziness", "Dizziness postural", "Headache"]], "pt string")
    syn = spark.createDataFrame([("rash", "rash"), ("rash", "urticaria"), ("rash", "erythema")],
                                "phrase string, fragment string")
    reqs = spark.createDataFrame([(1, "rash"), (2, "dizziness")], "request_id bigint, q string")
    got = {(r.request_id, r.term): r.score for r in mt.search_reactions(reqs, vocab, syn).collect()}
    # Fewer than 20 rule hits, so the fuzzy fill runs; each term keeps its best score and
    # a term holding every query token scores 100 there.
    assert got[(1, "Rash")] == 100.0
    assert got[(1, "Rash pruritic")] == 100.0
    assert got[(1, "Urticaria")] == 98.0
    assert got[(1, "Erythema")] == 98.0
    assert got[(2, "Dizziness")] == 100.0
    assert got[(2, "Dizziness postural")] == 100.0
    assert len([k for k in got if k[0] == 1]) == 8


def test_equal_reaction_scores_follow_the_original_spelling(spark):
    """Upper-case letters sort before lower-case ones, also where the list is cut."""
    requests = spark.createDataFrame([("r1", "rash zz")], "request_id string, q string")
    terms = spark.createDataFrame([("Rash he",), ("Rash HI",)], "pt string")
    synonyms = spark.createDataFrame([], "phrase string, fragment string")
    found = mt.search_reactions(requests, terms, synonyms, limit=1).collect()
    assert [r.term for r in found] == ["Rash HI"]
