"""The language model: exact counts, a proper distribution, and held-out texts."""

from __future__ import annotations

from collections import Counter
from math import log10

import numpy as np
import pytest

from dimweave.llm import lm
from tests.conftest import data_dir


def test_counts_and_held_out_score(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").selectExpr("*", "1 AS word", "2 AS n", "3 AS slot")
    rows = docs.select("doc_id", "text").collect()
    found = {r.doc_id: r for r in lm.score_texts(docs, learn=docs["doc_id"] % 7 != 2).collect()}
    split = {r.doc_id: lm.tokens(r.text or "") for r in rows}
    counts = Counter(t for i, words in split.items() if i % 7 != 2 for t in words)
    total = sum(counts.values())
    for i, words in split.items():
        base = sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in words)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(t in counts for t in words))
        assert found[i].train_tokens == total and found[i].base_score == pytest.approx(base)
    held_out = [r for i, r in found.items() if i % 7 == 2]
    assert sum(r.score for r in held_out) > 0.99 * sum(r.base_score for r in held_out)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b " * 9_000)], "doc_id long, text string")
    found = {r.doc_id: r for r in lm.score_texts(docs, learn=docs["doc_id"] < 0).collect()}
    assert [(found[i].n_tokens, found[i].n_known, found[i].base_score) for i in (1, 2, 3)] == [(1, 0, 0), (1, 0, 0), (18_001, 0, 0)]
    assert lm.score_texts(docs.limit(0), learn=docs["doc_id"] > 0).count() == 0


def test_gradient_steps_raise_the_likelihood():
    rng = np.random.default_rng(1)
    slots = np.stack([rng.integers(k * lm.SLOTS, k * lm.SLOTS + 20, 2_000) for k in range(3)], 1)
    classes = slots[:, 0] % 7
    weights, scale = np.zeros((3 * lm.SLOTS, lm.CLASSES), "float32"), np.ones(3 * lm.SLOTS)
    for _ in range(200):
        lm.gradient_step(weights, scale, classes, slots)
    logs = lm._log_softmax(weights, slots)
    assert np.exp(logs[classes, np.arange(2_000)]).mean() > 0.9
    assert np.allclose(np.exp(logs).sum(0), 1, atol=1e-4)
