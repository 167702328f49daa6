"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class, given the words before it,
times that of the word within its class. A class is chosen in two small steps,
first its family, then its place there, each by a softmax over weights of hashed
features: the previous word, the pair before, and the word before the previous
one (a skip). Frequent words have classes of their own; the
others share classes by their endings, which tell languages and word kinds
apart. Within a class, words follow their smoothed counts.
"""

from __future__ import annotations

import zlib
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dimweave.llm.near import words_of
from dimweave.llm.texts import documents, map_texts, slices
from dimweave.llm.word_sums import sum_over_words, word_counts
from dimweave.workspace import materialize

#: The token after the last word; no word holds white space.
END = "\n"
OWN_CLASSES, SHARED_CLASSES = 48, 96
CLASSES = OWN_CLASSES + SHARED_CLASSES
#: Classes of a family, and families.
WIDTH = 12
#: Slots of each of the three kinds of features. Each has a row of weights for families, and one for each family's classes.
SLOTS = 1 << 12
ROWS = 3 * SLOTS * (1 + WIDTH)
ROUNDS = 2
STEP_TOKENS = 4096
RATE = 0.5


def tokens(text: str) -> list[str]:
    return [*words_of(text), END]


class _Reader:
    """Turns words into classes and features; remembers distinct words up to a bound."""

    def __init__(self, own: dict[str, int]):
        self.own, self.seen = own, {}

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The class and the hash of each word."""
        if len(self.seen) > 500_000:
            self.seen.clear()
        seen = self.seen
        for word in set(words).difference(seen):
            raw = word.encode()
            seen[word] = self.own.get(word, OWN_CLASSES + zlib.crc32(raw[-3:]) % SHARED_CLASSES) << 32 | zlib.crc32(raw)
        codes = np.fromiter(map(seen.__getitem__, words), "int64", len(words))
        return codes >> 32, codes & 0xFFFFFFFF

    def examples(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Classes of all tokens; then the two choices that each stands for, and the weight rows (three) that decide each."""
        classes, hashes = self.codes([word for words in texts for word in words])
        first = np.cumsum([0, *map(len, texts)])[:-1]
        before = np.append(0, hashes[:-1])
        before[first] = 0
        skip = np.append(0, before[:-1])
        skip[first] = 0
        pair = (before * 31 + skip * 1_000_003) >> 7
        slots = np.stack([before % SLOTS, SLOTS + skip % SLOTS, 2 * SLOTS + pair % SLOTS], 1) * (1 + WIDTH)
        family, place = np.divmod(classes, WIDTH)
        rows = np.stack([slots, slots + 1 + family[:, None]], 1)
        return classes, np.stack([family, place], 1).ravel(), rows.reshape(-1, 3)


def _log_softmax(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log probabilities, a column for each choice to make."""
    scores = weights.take(rows[:, 0], 0)
    scores += weights.take(rows[:, 1], 0)
    scores += weights.take(rows[:, 2], 0)
    scores = scores.T.copy()
    scores -= scores.max(0)
    scores -= np.log(np.exp(scores).sum(0))
    return scores


def gradient_step(weights: np.ndarray, scale: np.ndarray, choices: np.ndarray, rows: np.ndarray) -> None:
    """One update of the weights in place; ``scale`` sums each row's squared gradients."""
    error = -np.exp(_log_softmax(weights, rows))
    error[choices, np.arange(len(choices))] += 1
    for column in rows.T:
        order = np.argsort(column)
        changed = column[order]
        ends = np.flatnonzero(np.diff(changed, append=-1))
        sums = np.cumsum(error.take(order, 1), 1, dtype="float64").take(ends, 1)
        change, changed = np.diff(sums, prepend=0), changed[ends]
        scale[changed] += (change**2).sum(0)
        weights[changed] += (RATE * change / np.sqrt(scale[changed])).T.astype("float32")


def _lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    ends = np.arange(len(values) + 1, dtype="int32") * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), pa.float32()))


def _train(texts: DataFrame, own: dict[str, int]) -> np.ndarray:
    """Weights of the class softmax. Each round covers its share of the texts; its tasks' updates are averaged."""
    context = texts.sparkSession.sparkContext
    weights = np.zeros((ROWS, WIDTH), "float32")
    schema = pa.schema([("row", pa.int32()), ("seen", pa.float64()), ("change", pa.list_(pa.float32()))])
    for turn in range(ROUNDS):
        shared = context.broadcast(weights)

        def run(batches, shared=shared):
            reader, own_weights = _Reader(own), shared.value.copy()
            scale, seen = np.full(len(own_weights), 1.0), np.zeros(len(own_weights))
            for part in (part for batch in batches for part in slices(batch)):
                _, choices, needed = reader.examples([tokens(text or "") for text in part.column(1).to_pylist()])
                seen += np.bincount(needed.ravel(), minlength=ROWS)
                for at in range(0, len(choices), 2 * STEP_TOKENS):
                    gradient_step(own_weights, scale, choices[at : at + 2 * STEP_TOKENS], needed[at : at + 2 * STEP_TOKENS])
            for rows in np.array_split(np.flatnonzero(seen), 8):
                change = (own_weights[rows] - shared.value[rows]) * seen[rows, None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int32()), pa.array(seen[rows]), _lists(change)], schema=schema
                )

        def average(batches):
            total, seen = np.zeros((ROWS, WIDTH)), np.zeros(ROWS)
            for batch in batches:
                rows = batch.column(0).to_numpy()
                np.add.at(seen, rows, batch.column(1).to_numpy())
                np.add.at(total, rows, batch.column(2).flatten().to_numpy().reshape(-1, WIDTH))
            rows = np.flatnonzero(seen)
            mean = (total[rows] / seen[rows, None]).astype("float32")
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int32()), pa.array(seen[rows]), _lists(mean)], schema=schema
            )

        kind = from_arrow_schema(schema)
        part = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn)
        # A row's updates meet in one task; there are as many as tasks have sent.
        updates = part.mapInArrow(run, kind).repartition("row").mapInArrow(average, kind).toArrow()
        for batch in updates.to_batches():
            weights[batch.column(0).to_numpy()] += batch.column(2).flatten().to_numpy().reshape(-1, WIDTH)
    return weights


def score_texts(
    docs: DataFrame, learn, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Learn from the documents that ``learn`` selects, and score all of them.

    Texts count as their words, with A-Z in lower case, and one end token; a
    null text counts as empty. Returns per document ``n_tokens``; ``n_known``,
    those seen in training; ``train_tokens``; ``base_score``, the log10
    probability by add-one smoothed counts; and ``score``, that by the model.
    """
    texts = documents(docs, id_column, text_column)
    held_in = documents(docs.where(learn), id_column, text_column)
    start = lambda: tokens
    counts = materialize(word_counts(held_in, start), "word-counts")

    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = [row.word for row in counts.orderBy(F.desc("n"), "word").limit(OWN_CLASSES).collect()]
    own = {word: k for k, word in enumerate(often)}
    ending = F.substring(F.col("word").cast("binary"), -3, 3)
    short = F.col("word").cast("binary")
    shared = F.crc32(F.when(F.octet_length("word") > 3, ending).otherwise(short)) % SHARED_CLASSES
    outside = ~F.col("word").isin(often) if often else F.lit(True)
    mass = np.ones(CLASSES)  # of a shared class: its tokens, its words, and one for all that is unseen
    for k, n in counts.where(outside).groupBy(shared.alias("k")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        mass[OWN_CLASSES + k] += n

    weights = texts.sparkSession.sparkContext.broadcast(_train(held_in, own))
    within = np.where(np.arange(CLASSES) < OWN_CLASSES, 0.0, -np.log10(mass))
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("class_score", pa.float64())])

    def scorer():
        reader = _Reader(own)

        def function(doc_ids, texts):
            split = [tokens(text or "") for text in texts]
            classes, choices, rows = reader.examples(split)
            logs = np.empty(len(choices))
            for at in range(0, len(choices), 2 * STEP_TOKENS):
                part = choices[at : at + 2 * STEP_TOKENS]
                logs[at : at + len(part)] = _log_softmax(weights.value, rows[at : at + len(part)])[part, np.arange(len(part))]
            scores = logs.reshape(-1, 2).sum(1) / np.log(10) + within[classes]
            sizes = list(map(len, split))
            starts = np.cumsum([0, *sizes])[:-1]
            return {"doc_id": doc_ids, "n_tokens": sizes, "class_score": np.add.reduceat(scores, starts)}

        return function

    values = counts.select(
        "word",
        "n",
        F.log10(F.col("n") + 1).alias("seen_score"),
        F.when(outside, F.log10(F.col("n") + 1)).otherwise(0.0).alias("word_score"),
        F.lit(1.0).alias("n_known"),
    )
    sums = sum_over_words(texts.withColumn("text", F.coalesce("text", F.lit(""))), values, start)
    unit = log10(total + distinct + 1)
    return map_texts(texts, scorer, schema).join(sums, "doc_id").select(
        "doc_id",
        "n_tokens",
        F.round("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("seen_score") - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("class_score") + F.col("word_score")).alias("score"),
    )
