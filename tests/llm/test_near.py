"""The near-duplicate join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dimweave.llm.components import connected_components
from dimweave.llm.near import bitmap, maybe_similar, near_duplicates, segment_keys, words_of

SCHEMA = "doc_id long, text string"


def plain_components(rows):
    def shingles(text):
        words = words_of(text or "")
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [(i, shingles(text)) for i, text in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return words


@pytest.mark.parametrize("seed, batch_rows", [(1, 10_000), (2, 3)])
def test_components_match_all_pairs(spark, seed, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(seed)
    line = [f"c{i}" for i in range(30)]
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", "É é", "é é", "x " * 3_000]
    for _ in range(40):
        words = [f"w{rng.randrange(5_000)}" for _ in range(rng.choice([4, 6, 12, 30, 100, 300]))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(6)):  # chains of copies, near the limit and beyond it
            words = edited(rng, words, rng.randrange(1 + len(words) // 20))
            texts.append(" ".join(words + line * rng.randrange(2)))
    texts += [" ".join(line + [f"u{k}{i}" for i in range(60)]) for k in range(30)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS name", "2 AS key", "3 AS label").repartition(5)
    found = {r[0]: tuple(r[1:]) for r in near_duplicates(docs).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == plain_components(rows)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(4)
    for size in list(range(4, 60)) + [200, 511, 512, 700, 1_023, 1_500]:
        for _ in range(10):
            union = np.unique(rng.integers(0, 1 << 63, size, dtype="uint64"))
            apart = size // 4
            split = rng.integers(0, apart + 1)
            one, two = np.sort(union[: size - split]), np.sort(union[apart - split :])
            if 100 * (size - apart) >= 75 * size and apart:
                common = np.sort(rng.choice(union, size // 3))
                assert np.intersect1d(segment_keys(one, common), segment_keys(two, common)).size


@pytest.mark.parametrize("similarity", [30, 75])
def test_bitmaps_keep_every_link_and_part_unlike_sets(similarity):
    rng = np.random.default_rng(5)
    draw = lambda size: rng.integers(0, 1 << 63, size, dtype="uint64")
    sets = [draw(size) for size in (1, 2, 5, 40, 120, 250, 255, 300, 900, 2_000)]
    for base in list(sets):
        for share in (1.0, 0.9, 0.8, 0.6, 0.3):
            kept = base[: max(1, int(len(base) * share))]
            sets.append(np.append(kept, draw(int(rng.integers(0, 1 + len(base) // 6)))))
    first = maybe_similar([bitmap(s) for s in sets], list(map(len, sets)), similarity)
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            shared = len(np.intersect1d(one, two))
            if 100 * shared >= similarity * (len(one) + len(two) - shared):
                assert first[i] == first[j]
    assert len(set(first.tolist())) >= 8


def test_connected_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101)], "a long, b long")
    labels = {r.node: r.label for r in connected_components(links).collect()}
    assert labels == {i: 0 for i in range(41)} | {100: 100, 101: 100}
