"""The language model against counting all n-grams in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import language_model as lm

SCHEMA = "doc_id long, text string, learned string"


def made_up_texts(n: int, seed: int) -> list[str]:
    """Invented texts in which a word depends on the one before."""
    rng = random.Random(seed)
    follows = {w: rng.choices("abcdefgh", k=2) for w in "abcdefghXYZ"}
    texts = []
    for _ in range(n):
        words = [rng.choice("abcdefgh")]
        while rng.random() < 0.95:
            words.append(rng.choice(follows[words[-1]]) if rng.random() < 0.8 else rng.choice("abcdefghXYZ"))
        texts.append(" ".join(words))
    return texts


def brute_force(texts, learn, order, weights):
    sides = [["<s>", *(t or "").encode().lower().decode().split(), "</s>"] for t in texts]
    grams = [
        Counter(tuple(s[i : i + n]) for s, known in zip(sides, learn, strict=True) if known for i in range(len(s) - n + 1))
        for n in range(1, order + 1)
    ]
    words = {g: n for g, n in grams[0].items() if g != ("<s>",)}
    total = sum(words.values())
    for side in sides:
        score = base = 0.0
        for i in range(1, len(side)):
            p = 1 / (len(words) + 1)
            for n in range(1, order + 1):
                context = total if n == 1 else grams[n - 2][tuple(side[i - n + 1 : i])] if i >= n - 1 else 0
                if context:
                    weight = weights[n - 1][context.bit_length()]
                    p = weight * grams[n - 1][tuple(side[i - n + 1 : i + 1])] / context + (1 - weight) * p
            score += math.log10(p)
            base += math.log10((words.get((side[i],), 0) + 0.5) / (total + 0.5 * (len(words) + 1)))
        yield len(side) - 1, sum((w,) in words for w in side[1:]), total, base, score


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 500)
    weights = [np.concatenate([[0], np.linspace(0.2, 0.9, lm.GROUPS - 1)]) for _ in range(order)]
    monkeypatch.setattr(lm, "learn_weights", lambda *_: weights)
    texts = [*made_up_texts(60, order), None, "", " \t\n", "É é " + "a b " * 3000, "a b", "a b"]
    rows = [(None if i == 3 else i // 2, t, "x") for i, t in enumerate(texts)]
    learn = [i % 4 != 1 for i in range(len(texts))]
    frame = spark.createDataFrame([(*r, k) for r, k in zip(rows, learn, strict=True)], SCHEMA + ", use boolean")
    got = lm.score_documents(frame, F.col("use"), order).collect()
    want = [(r[0], k, *found) for r, k, found in zip(rows, learn, brute_force(texts, learn, order, weights), strict=True)]
    key = lambda row: (str(row[0]), row[1], row[2], round(row[6], 6))
    for a, b in zip(sorted(map(tuple, got), key=key), sorted(want, key=key), strict=True):
        assert a[:5] == b[:5]
        assert a[5:] == pytest.approx(b[5:])


def test_longer_contexts_predict_held_out_texts_better(spark):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts(1500, 9))]
    frame = spark.createDataFrame(rows, SCHEMA)
    totals = {}
    for order in (1, 2):
        scores = lm.score_documents(frame, F.col("doc_id") % 5 != 1, order)
        totals[order] = scores.where("not learned").agg(F.sum("score"), F.sum("base_score")).first()
    assert totals[1][0] == pytest.approx(totals[1][1], rel=0.02)
    assert totals[2][0] > 0.8 * totals[1][0]


def test_weight_maximises_the_likelihood():
    rng = np.random.default_rng(5)
    ratio, n = rng.choice([0, 0.5, 3, 20], 50), rng.integers(1, 100, 50)
    likelihood = lambda w: (n * np.log(w * ratio + 1 - w)).sum()
    best = max(np.linspace(0.001, 0.999, 999), key=likelihood)
    assert lm.best_weight(ratio, n, 500) == pytest.approx(best, abs=0.003)


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a b", "x")], SCHEMA)
    row = lm.score_documents(frame, F.lit(None).cast("boolean")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)
    assert lm.score_documents(frame.limit(0), F.lit(True)).count() == 0


def test_memory_follows_the_block_not_the_batches_or_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(lm, "SLICE_TOKENS", 50)
    texts = [(i, text, True) for i, text in enumerate(made_up_texts(200, 5))]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    try:
        blocks = lm.pack(spark.createDataFrame(texts, "doc_id long, text string, learn boolean").coalesce(1)).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(b.held_out for b in blocks) == [False, True]
    assert sorted(i for b in blocks for i in b.doc_ids) == list(range(200))
    for block in blocks:
        grams = lm.Grams(block.asDict(), 2, 3)
        slices = list(grams.spread(grams.counts()[grams.dealt]))
        assert [i for rows, *_ in slices for i in range(rows.start, rows.stop)] == list(range(len(block.doc_ids)))
        assert all(t.stop - t.start <= 50 or rows.stop - rows.start == 1 for rows, t, _ in slices)
