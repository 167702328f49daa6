"""Ranked search against scores of every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np

from dimweave.llm.search import Ball, Rankings, Vectors, rank_documents
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, top=10):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n_docs, n_terms = sum(n > 0 for n in lengths), sum(lengths)
    held = Counter(term for _, c in counts for term in c)
    ranking = defaultdict(list)
    for item_id, text in items:
        scores = []
        for (doc_id, c), n in zip(counts, lengths):
            score = 0
            for term in terms_of(text):
                if c[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                    score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * (25 + 75 * n * n_docs // n_terms)))
            if score > 0:
                scores.append((-score, doc_id))
        ranking[item_id] = [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return ranking


def found_ranking(df):
    ranking = defaultdict(list)
    for row in df.orderBy("item_id", "rank").collect():
        ranking[row.item_id].append((row.rank, row.doc_id, row.score))
    return ranking


def test_rankings_match_scores_of_all_documents(spark):
    folder = data_dir("sf0.001")
    real = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    odd = [None, "", " .", "ÀÉ àé", "A a\x7fa-a_a", "x" * 300_000, *["the very same text"] * 30]
    odd_items = [(900, None), (901, ""), (902, "no-such-term-anywhere"), (903, "A a a"), (904, "Àé àé same Same text"), (905, "THE")]
    docs = real.union(spark.createDataFrame([(50_000 - i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    asked = spark.createDataFrame([(*i, "x", 1) for i in items + odd_items], "item_id long, text string, doc_id string, rank int")
    expected = plain_ranking([tuple(r) for r in docs.collect()], items + odd_items)
    for turn_bytes in (1 << 20, 3_000):
        found = found_ranking(rank_documents(docs.withColumn("score", docs.doc_id), asked, turn_bytes=turn_bytes))
        assert found == {item: ranking for item, ranking in expected.items() if ranking}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs, items).count() == 1


def test_balls_that_cannot_matter_are_skipped(monkeypatch):
    """Documents in clear groups: only the group that shares an item's terms is scored."""
    pick = np.random.default_rng(3)
    groups, size, width = 40, 100, 5
    terms = np.concatenate([np.arange(g * width, (g + 1) * width) for g in range(groups) for _ in range(size)]).astype("int32")
    values = pick.integers(800_000, 900_000, len(terms))
    vectors = Vectors(np.arange(groups * size), np.arange(groups * size + 1) * width, terms, values)
    weights = np.zeros((groups * width, 2), "int64")
    weights[35:40, 0] = weights[100:105, 1] = 5_000
    scored = []
    add = Rankings.add
    monkeypatch.setattr(Rankings, "add", lambda self, v, items: (scored.append(len(v.ids)), add(self, v, items)))
    rankings = Rankings(weights, 10)
    rankings.search(Ball(vectors, rankings.scale))
    scores = np.add.reduceat(weights[terms] * values[:, None], vectors.starts[:-1])
    for item in (0, 1):
        order = np.lexsort((vectors.ids, -scores[:, item]))[:10]
        assert rankings.best[item] == [(-scores[i, item], i) for i in order]
    assert sum(scored) < groups * size / 4
