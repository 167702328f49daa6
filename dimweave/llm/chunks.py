"""Encoding texts through a table of their distinct chunks.

Where no token can span a chunk border, a text's IDs are its chunks' IDs in
order. Corpus text repeats its chunks, so each distinct one is segmented once
per table and every occurrence is a lookup by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dimweave.llm.tokenizers import load_tokenizer
from dimweave.llm.word_sums import most_frequent, word_counts
from dimweave.workspace import materialize

#: Entries of a table before it starts afresh, and the longest chunk it keeps; they bound a task's memory.
MAX_ENTRIES, MAX_CHUNK_CHARS = 1_000_000, 64
#: Documents, about, whose chunks are counted for the table that all tasks start with, and its longest length.
SAMPLE, SHARED_CHUNKS = 16_000, 1 << 18


class ChunkTable:
    """Little-endian unsigned 32-bit IDs of chunks, filled on demand.

    ``encode`` takes a list of strings and returns a list of ID lists. ``shared``
    holds chunks that need not be encoded again (:func:`shared_chunks`).
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], shared: Broadcast | None = None):
        self._encode, self._shared = encode, shared
        self._ids: dict[str, bytes] = dict(zip(*shared.value)) if shared else {}

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """The IDs of each text, given as its chunks in order."""
        if len(self._ids) > MAX_ENTRIES:
            self._ids = dict(zip(*self._shared.value)) if self._shared else {}
        table = self._ids
        missing = list(set().union(*texts).difference(table))
        table.update(
            (chunk, np.array(ids, "<u4").tobytes())
            for chunk, ids in zip(missing, self._encode(missing))
        )
        out = [b"".join(map(table.__getitem__, chunks)) for chunks in texts]
        for chunk in missing:
            if len(chunk) > MAX_CHUNK_CHARS:
                del table[chunk]
        return out


def shared_chunks(texts: DataFrame, tokenizer_path: str) -> Broadcast:
    """The most frequent chunks of a bounded sample of ``doc_id, text``, with their IDs, for all tasks.

    Otherwise every task encodes the frequent chunks anew. The table only saves
    work: chunks that it lacks are encoded where they occur, so IDs do not depend on it.
    """
    step = max(1, texts.count() // SAMPLE)
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)
    schema = pa.schema([("word", pa.string()), ("ids", pa.binary())])

    def encode(batches):
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            ids = [np.array(ids, "<u4").tobytes() for ids in tokenizer.encode(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], schema=schema)

    counted = materialize(word_counts(sample, lambda: load_tokenizer(tokenizer_path).split), "chunk-counts")
    often = most_frequent(counted.where((F.col("n") > 1) & (F.length("word") <= MAX_CHUNK_CHARS)), SHARED_CHUNKS)
    table = often.select("word").mapInArrow(encode, from_arrow_schema(schema)).toArrow()
    return texts.sparkSession.sparkContext.broadcast((table["word"].to_pylist(), table["ids"].to_pylist()))
