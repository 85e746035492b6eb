"""The quality classifier on held-out texts and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from vigilo.llm import text_quality

SCHEMA = "doc_id long, text string, score string"


def _texts(n: int, seed: int) -> list[tuple[int, str, str]]:
    """Sentences; every fourth text shouts, repeats itself or consists of table cells."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(draw.choice("aeinrstlé") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(20, 80))]
        text = " ".join(words).capitalize() + "."
        if i % 4 == 0:
            text = draw.choice([text.upper().replace(" ", "!! "), " ".join(words[:5] * 10), " | ".join(words)])
        rows.append((i, text, ""))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = _texts(2000, 1)
    web = spark.createDataFrame(rows[:1600], SCHEMA)
    model = text_quality.learn_quality(web, web.where("doc_id % 8 IN (1, 3, 6)"))
    assert model.prior == pytest.approx(0.75, abs=0.1)
    scored = text_quality.score_quality(spark.createDataFrame(rows[1600:], SCHEMA), model).collect()
    right = [(row["score"] >= 0.3) == (row["doc_id"] % 4 != 0) for row in scored]
    assert sum(right) / len(right) > 0.95


def test_odd_texts_and_missing_sides(spark):
    texts = [None, "", "   ", "\U0001F600", "A " * 700_000]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    blank = text_quality.learn_quality(docs, docs.limit(0))
    assert [row["score"] for row in text_quality.score_quality(docs, blank).collect()] == [0.5] * len(texts)
    single = text_quality.learn_quality(docs, docs.limit(1))
    assert all(0 <= row["score"] <= 1 for row in text_quality.score_quality(docs, single).collect())
    assert text_quality.score_quality(docs.limit(0), single).count() == 0


def test_features_do_not_depend_on_batches():
    texts = [t for _, t, _ in _texts(50, 2)] + [None, "", "Word word. " * 200_000]
    together = np.concatenate(list(text_quality._features(pa.array(texts))))
    alone = np.concatenate([next(text_quality._features(pa.array([t], pa.string()))) for t in texts])
    np.testing.assert_allclose(together, alone, atol=1e-6)
