"""Periodic runs against a search through every period of every text."""

from __future__ import annotations

import random

import pytest

from dimweave.llm.runs import collapse_runs, periodic_runs


def plain_runs(words):
    """Every maximal stretch that keeps a period, from the smallest period on."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_texts():
    """Made-up texts over few words, with repeated blocks, blocks of repeated blocks, and breaks at any place."""
    pick = random.Random(5)
    for _ in range(500):
        alphabet = "abcdefgh"[: pick.randint(1, 8)]
        words = []
        while len(words) < pick.choice([5, 30, 200]):
            block = pick.choices(alphabet, k=pick.choice([1, 2, 3, 5, 8, 13, 16, 31]))
            if pick.random() < 0.3:
                block = block * pick.randint(2, 9) + pick.choices(alphabet, k=1)
            words += (block * pick.randint(1, 8))[pick.randint(0, 3) :]
        yield words


@pytest.fixture(scope="module")
def texts():
    return [None, "", " \n\t", "a", "a " * 6, "a " * 5, "word " * 50_000, "ab ab ab ab", "ab ab ab ab ab ab\x1cx"] + [
        " ".join(words) for words in made_up_texts()
    ]


def test_runs_and_collapsed_texts_match_a_plain_search(spark, texts):
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    found = {row.doc_id: row for row in periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        # A long text of one word would take the plain search too long; its only run is known.
        runs = plain_runs(words) if len(words) < 5_000 else [(0, len(words), 1)]
        assert found[doc_id].n_words == len(words)
        assert [tuple(run) for run in found[doc_id].runs] == runs, text
        assert found[doc_id].collapsed == plain_collapse(words, runs)


def test_runs_may_overlap():
    words = "a a a a a a b a a a a a a b a a a a a a b a a a a a a b".split()
    runs = plain_runs(words)
    assert len(runs) == 5
    assert collapse_runs(words, runs) == plain_collapse(words, runs) == "a b"


def test_repeated_null_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "x " * 8), (1, "x " * 8), (None, None)], "doc_id long, text string")
    assert sorted(row.n_words for row in periodic_runs(docs).collect()) == [0, 8, 8]
    assert periodic_runs(docs.limit(0)).count() == 0
