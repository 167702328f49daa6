"""Repeated lines against a comparison of all pairs, and the stages of the pipeline."""

from __future__ import annotations

import random

import corpus_pipeline
from dimweave.llm.lines import edits_apart, repeated_lines
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string"


def test_edits_apart():
    pairs = {("a b c", "a b c"): 0, ("a b c", "a x c"): 1, ("a b c", "a c"): 1, ("c", "b c"): 1, ("a b", "b a"): 2, ("a b c", "b c d"): 2, ("a", "b"): 1}
    for (one, two), edits in pairs.items():
        assert edits_apart(one.split(), two.split(), 2) == edits_apart(two.split(), one.split(), 2) == edits
    assert edits_apart(list("abcdef"), list("xyz"), 9) == 6 and edits_apart(list("abcdef"), list("xyz"), 3) == 4


def test_short_lines_must_be_equal_and_long_ones_may_differ_in_places(spark):
    long = [f"word{i}" for i in range(300)]
    changed = lambda *at: " ".join("typo" if i in at else word for i, word in enumerate(long))
    texts = [
        "License: MIT\nLicense: Apache\nyes\nno\nLicense:  MIT",
        " ".join(long),
        changed(20, 250),
        "typo " + changed(5, 90, 170, 290),
        changed(*range(0, 300, 10)),
        "the quick brown fox jumps over the lazy dog",
        "the quick brown fox jumps over the lazy cat",
        "the quick brown cat jumps over the lazy cow",
    ]
    found = repeated_lines(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(0, 5, 0, 1, 0), (2, 1, 1, 1, 2), (3, 1, 1, 1, 5), (6, 1, 5, 1, 1)]


def _distance(one, two):
    """Edits between two word lists, by the whole table of their beginnings."""
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t\n", "same line here\nsame  line here", "x", "y"]
    seeds = [[f"w{rng.randrange(30)}" for _ in range(size)] for size in (1, 3, 6, 7, 8, 9, 12, 15, 16, 17, 24, 31, 32, 33, 50, 64, 70)]
    for _ in range(80):
        lines = []
        for words in rng.choices(seeds, k=3):
            words = list(words)
            for _ in range(rng.randrange(5)):
                at = rng.randrange(len(words) + 1)
                words[at : at + rng.randrange(2)] = [f"w{rng.randrange(30)}"] * rng.randrange(2)
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).selectExpr("*", "1 AS line_no", "'a' AS line")
    lines = [((i, k), line.split()) for i, t in enumerate(texts) for k, line in enumerate((t or "").split("\n"), 1) if line.split()]
    allowed = lambda size: sum(size >= least for least in (8, 16, 32, 64))
    expected = set()
    for at, (place, words) in enumerate(lines):
        if any(_distance(words, earlier) <= allowed(min(len(words), len(earlier))) for _, earlier in lines[:at]):
            expected.add(place)
    found = repeated_lines(docs).collect()
    assert {(r.doc_id, r.line_no) for r in found} == expected and len(found) == len(expected)
    assert all(r[2:4] < r[:2] for r in found)
    repeats = spark.createDataFrame([(1, "x " * 5_000), (2, "x " * 4_999)], SCHEMA)
    assert [tuple(r) for r in repeated_lines(repeats).collect()] == [(2, 1, 1, 1, 1)]
    assert repeated_lines(docs.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_and_drops_copies(spark, tmp_path):
    prose = [r.text for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("lang = 'en' AND length(text) BETWEEN 900 AND 1200 AND text NOT LIKE '%=%'").orderBy("doc_id").limit(3).collect()]
    secret = "0123456789abcdef" * 2  # made up for the test
    texts = [prose[0], prose[0] + " ", prose[0] + " end", f"{prose[1]} password={secret} ok", None, "...", prose[2]]
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = sorted(r.doc_id for r in docs.collect())
    assert list(kept.values()) == [[0, 1, 2, 3, 6], [0, 1, 2, 3, 6], [0, 3, 6], [0, 3, 6]]
    masked = docs.where("doc_id = 3").first()
    assert masked.text == f"{prose[1]} [secret] ok" and masked.n_chars == len(masked.text)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in packed} == {0, 3, 6} and len({r.sequence_id for r in packed}) == 1


def test_documents_without_any_language_label_are_kept(spark):
    rows = [(1, "Some plain prose.", None), (2, None, None), (3, "... 12", None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]


def test_texts_without_a_main_language_are_dropped(spark):
    one, other = ("".join(f"{a}{b}{c} " for a in letters for b in letters for c in letters) for letters in ("abcde", "vwxyz"))  # made-up languages
    rows = [(1, one, "one"), (2, other, "other"), (3, one + other, None), (4, one * 4 + other, None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, "one"), (2, "other"), (4, "one")]


def test_pipeline_input_rules(spark):
    """Repeated rows, rows without an ID, an empty table, and columns named like those of the operators."""
    secret = "0123456789abcdef" * 2  # made up for the test
    rows = [(1, "Some plain prose.", "en"), (1, "Some plain prose.", "en"), (None, "Some other prose.", "en"), (2, f"token={secret} here", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.selectExpr("*", "1 AS spans", "'x' AS lang_pred", "'y' AS masked", "2 AS component_id", "true AS kept", "'z' AS label")
    for given, expected in ((docs, [(1, "Some plain prose."), (2, "[secret] here")]), (docs.limit(0), [])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            given = stage(spark, given, "")
            assert given.columns == docs.columns
        assert sorted((r.doc_id, r.text) for r in given.collect()) == expected
        assert corpus_pipeline.pack_sequences(spark, given, "").count() == len(expected)
