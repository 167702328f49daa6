"""Counting distinct words of a corpus, and summing per-word values over its documents.

A corpus has few frequent words and many rare ones. The frequent head of the
word table, bounded by ``HEAD_WORDS``, is looked up inside the tasks that read
the texts; only the rare rest of each document is joined through a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Most words whose values are sent to every task; a few MB.
HEAD_WORDS = 1 << 18
#: Distinct words a task holds before it hands on its counts.
HELD_WORDS = 300_000


def word_counts(docs: DataFrame, start: Callable) -> DataFrame:
    """``word, n``: how often each distinct word occurs in the ``text`` column.

    ``start()`` returns, once per task, the function that splits a text.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def run(batches):
        split, held = start(), Counter()
        full = lambda: pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())}, schema)
        for batch in batches:
            for text in batch.column(0):
                held.update(split(text.as_py() or ""))
                if len(held) > HELD_WORDS:
                    yield full()
                    held.clear()
        yield full()

    parts = docs.select("text").mapInArrow(run, from_arrow_schema(schema))
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(words: DataFrame, size: int) -> DataFrame:
    """The most frequent words, at most ``size``: all whose count reaches a limit."""
    room, limit = size, 1 << 62
    for n, with_n in sorted(words.groupBy("n").count().collect(), reverse=True):
        if with_n > room:
            break
        room, limit = room - with_n, n
    return words.where(F.col("n") >= limit)


def sum_over_words(docs: DataFrame, words: DataFrame, start: Callable, head_words: int = HEAD_WORDS) -> DataFrame:
    """Per document, the sum of each value column of ``words`` over all its words.

    ``docs`` has ``doc_id`` and ``text``; ``words`` has ``word``, its count ``n``
    and the values, and should be a written table, as it is read twice. Words
    that it lacks add nothing.
    """
    values = [c for c in words.columns if c not in ("word", "n")]
    head = most_frequent(words, head_words).toPandas()
    head = docs.sparkSession.sparkContext.broadcast((head["word"].tolist(), head[values].to_numpy("float64")))
    # No word has a space after another character, so the key of a document's own row never meets one.
    schema = pa.schema(
        [("doc_id", pa.int64()), ("word", pa.string()), ("times", pa.int64()), *((f"head_{c}", pa.float64()) for c in values)]
    )

    def run(batches):
        split = start()
        names, table = head.value
        row_of = {word: i for i, word in enumerate(names)}
        for batch in batches:
            ids, keys, times, sums = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = Counter(split(text.as_py() or ""))
                rare = [w for w in counts if w not in row_of]
                often = [counts.pop(w) for w in rare]
                known = np.fromiter(map(row_of.__getitem__, counts), "int64", len(counts))
                ids += [doc_id] * (len(rare) + 1)
                keys += [f"{doc_id} ", *rare]
                times += [0, *often]
                sums.append(np.fromiter(counts.values(), "float64", len(counts)) @ table[known])
                sums += [None] * len(rare)
                if len(ids) > 50_000:
                    yield packed(ids, keys, times, sums)
                    ids, keys, times, sums = [], [], [], []
            yield packed(ids, keys, times, sums)

    def packed(ids, keys, times, sums):
        columns = [[None if s is None else s[k] for s in sums] for k in range(len(values))]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip((ids, keys, times, *columns), schema.types)], schema=schema
        )

    found = docs.select("doc_id", "text").mapInArrow(run, from_arrow_schema(schema))
    total = lambda c: F.coalesce(f"head_{c}", F.col("times") * F.col(c), F.lit(0.0))
    return (
        found.join(words.drop("n"), "word", "left")
        .groupBy("doc_id")
        .agg(*(F.sum(total(c)).alias(c) for c in values))
    )
