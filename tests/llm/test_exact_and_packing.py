"""Exact de-duplication and packing over whole document tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimweave.llm import packing
from dimweave.llm.exact import build_directory, mark_exact_duplicates
from dimweave.llm.packing import best_fit, crossover, cut_documents, pack_documents, pack_pieces
from dimweave.llm.tokenizers import vocabulary_path
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    real = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    odd = [None, "", " ", "\n\t", "a b", "a  b", "a b", " a b", "x " * 40_000, "x\n" * 40_000]
    odd = spark.createDataFrame([(5_000 + i, t) for i, t in enumerate(odd)], SCHEMA)
    return real.union(odd).selectExpr("*", "0 AS address", "'x' AS bucket", "1 AS piece").cache()


@pytest.mark.parametrize("capacity", [1 << 20, 40])
def test_exact_duplicates_match_a_dictionary(docs, capacity):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")].append(row.doc_id)
    found = {row.doc_id: row for row in mark_exact_duplicates(docs, capacity).collect()}
    assert len(found) == docs.count()
    for text, ids in groups.items():
        sha = hashlib.sha256(text.encode()).hexdigest()
        for i in ids:
            assert found[i][1:5] == (min(ids), len(ids), i == min(ids), sha)


def test_directory_splits_overfull_buckets(spark):
    addresses = spark.range(10_000).select(F.xxhash64("id").alias("address"))
    directory = build_directory(addresses, capacity=1_000)
    sizes = defaultdict(int)
    shift = 64 - (len(directory).bit_length() - 1)
    for (address,) in addresses.collect():
        sizes[directory[(address % (1 << 64)) >> shift]] += 1
    assert max(sizes.values()) <= 1_000 and len(sizes) >= 10
    assert set(build_directory(addresses.limit(0))) == {0}


def test_no_documents(docs):
    assert mark_exact_duplicates(docs.limit(0)).count() == 0
    assert pack_documents(docs.limit(0), vocabulary_path("word_bpe_49k.json")).count() == 0


def test_packing_holds_every_token_once(docs):
    from tokenizers import Tokenizer

    path = vocabulary_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = pack_documents(docs, path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for row in docs.collect():
        ids = np.array(library.encode(row.text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted(pieces[row.doc_id], key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 4096))
        for r in own:
            part = ids[r.start : r.start + 4096]
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(part.tobytes()))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    total = sum(r.length for r in rows)
    assert len(sequences) <= -(-total // 4096) + 1


def test_packing_in_several_groups_stays_near_the_least(spark, docs):
    pieces = cut_documents(docs, vocabulary_path("word_bpe_49k.json")).cache()
    packed = pack_pieces(pieces, group_pieces=200)
    assert packed.count() == pieces.count()
    least = -(-pieces.agg(F.sum("length")).first()[0] // 4096)
    assert packed.select("sequence_id").distinct().count() <= 1.01 * least + 1


def test_groups_stay_bounded_when_bins_cannot_be_filled(spark, monkeypatch):
    sizes = []
    pack = packing._pack_groups

    def watched(pieces, groups, capacity, turn):
        sizes.append(pieces.count() / groups)
        return pack(pieces, groups, capacity, turn)

    monkeypatch.setattr(packing, "_pack_groups", watched)
    pieces = spark.range(2_000).selectExpr("id AS doc_id", "0 AS piece", "2050 + id % 2000 AS length").cache()
    packed = packing.pack_pieces(pieces, group_pieces=200)
    assert packed.count() == packed.select("sequence_id").distinct().count() == 2_000
    assert max(sizes) <= 200 and len(sizes) < 4


def test_crossover_keeps_every_item_once():
    import random

    rng = random.Random(3)
    lengths = [rng.randint(1, 60) for _ in range(300)]
    one = best_fit(lengths, list(range(300)), [], 100)
    two = best_fit(lengths, list(range(150, 300)), best_fit(lengths, list(range(150)), [], 100), 100)
    child = crossover(lengths, one, two, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(300))
    assert all(sum(lengths[i] for i in b) <= 100 for b in child)
