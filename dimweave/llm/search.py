"""Ranked lexical search by exact inner products in ball trees.

A document's score for an item is an inner product: the item's terms, weighted by
their rarity, times how strongly the document holds each. Every task arranges its
documents in a tree of balls. No document in a ball scores above the item's product
with the centre plus its norm times the radius, so balls are visited best first, and
those that cannot reach an item's ranking so far are skipped. Bounds are rounded up;
scores are integers, so the ranking does not depend on how documents are dealt out.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dimweave.llm.texts import documents, map_texts
from dimweave.workspace import materialize

#: Bytes of item texts that are ranked in one pass over the documents.
TURN_BYTES = 1 << 20
#: Documents in a ball that is not divided further.
LEAF = 64
#: Percentage by which the length of a document lessens its scores.
LENGTH_SHARE = 75

#: ASCII letters in lower case and digits; all else in ASCII parts terms, and other characters belong to them.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

_COUNTED = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])
_FOUND = pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def split_terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(_TERM_BYTES).split()


def term_counts(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times``: a text's number of terms, and how often it holds those of the vocabulary."""

    def start():
        def count_terms(ids, texts):
            out = {name: [] for name in _COUNTED.names}
            for doc_id, text in zip(ids, texts):
                words = split_terms(text)
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                for column, value in zip(out.values(), (doc_id, len(words), list(found), list(found.values()))):
                    column.append(value)
            return out

        return count_terms

    return map_texts(texts.withColumn("text", F.col("text").cast("binary")), start, _COUNTED)


@dataclass
class Vectors:
    """Documents as sparse vectors: the terms and values of row ``i`` lie at ``starts[i]`` to ``starts[i + 1]``."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def rows(self, chosen: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[chosen]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(starts[-1]) + np.repeat(self.starts[chosen] - starts[:-1], sizes)
        return Vectors(self.ids[chosen], starts, self.terms[places], self.values[places])

    def row(self, i: int, width: int) -> np.ndarray:
        dense = np.zeros(width)
        dense[self.terms[self.starts[i] : self.starts[i + 1]]] = self.values[self.starts[i] : self.starts[i + 1]]
        return dense

    def products(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of every row with one vector."""
        return np.add.reduceat(self.values * dense[self.terms], self.starts[:-1])


class Ball:
    """Documents around a centre; divided in two halves unless it is a leaf."""

    def __init__(self, vectors: Vectors, scale: np.ndarray, leaf: int = LEAF):
        width = len(scale)
        scaled = Vectors(vectors.ids, vectors.starts, vectors.terms, vectors.values * scale[vectors.terms])
        squares = np.add.reduceat(scaled.values**2, scaled.starts[:-1])
        centre = np.bincount(scaled.terms, scaled.values, width) / len(vectors.ids)
        self.terms = np.flatnonzero(centre)
        self.centre = centre[self.terms]
        apart = squares + centre @ centre - 2 * scaled.products(centre)
        # The terms of each difference may be off by this share of their size, as sums of ``width`` products.
        self.radius = math.sqrt(max(apart.max(), 0) + 4 * (width + 8) * 2**-52 * (squares.max() + centre @ centre))
        self.vectors, self.halves = vectors, ()
        if len(vectors.ids) > leaf:
            far = scaled.row(int(apart.argmax()), width)
            farthest = scaled.row(int((squares - 2 * scaled.products(far)).argmax()), width)
            order = np.argsort(scaled.products(farthest - far), kind="stable")
            middle = len(order) // 2
            self.vectors = None
            self.halves = tuple(Ball(vectors.rows(np.sort(part)), scale, leaf) for part in (order[:middle], order[middle:]))


class Rankings:
    """The best documents of every item so far.

    ``weights`` has a row per term and a column per item; an inner product with a
    column is a score. Only scores above 0 count, and equal ones go by ID.
    """

    def __init__(self, weights: np.ndarray, top: int):
        self.weights, self.top = weights, top
        self.best: list[list[tuple[int, int]]] = [[] for _ in range(weights.shape[1])]
        #: The score that a further document must reach.
        self.needed = np.ones(weights.shape[1], "int64")
        # Dividing a term's weight between both sides makes balls of documents with like rare terms smaller.
        self.scale = np.sqrt(np.maximum(weights.max(1, initial=0), 1))
        self.scaled = weights / self.scale[:, None]
        self.norms = np.sqrt((self.scaled**2).sum(0))

    def bounds(self, ball: Ball, items: np.ndarray) -> np.ndarray:
        """What no document in the ball can exceed."""
        bounds = ball.centre @ self.scaled[np.ix_(ball.terms, items)] + self.norms[items] * ball.radius
        return bounds * (1 + 8 * (len(self.scale) + 8) * 2**-52) + 1

    def add(self, vectors: Vectors, items: np.ndarray) -> None:
        """Score all given documents exactly."""
        products = self.weights[np.ix_(vectors.terms, items)] * vectors.values[:, None]
        scores = np.add.reduceat(products, vectors.starts[:-1], axis=0)
        for column in np.flatnonzero(scores.max(0) >= self.needed[items]):
            item, of = items[column], scores[:, column]
            rows = np.flatnonzero(of >= self.needed[item])
            best = self.best[item] + list(zip((-of[rows]).tolist(), vectors.ids[rows].tolist()))
            self.best[item] = best = heapq.nsmallest(self.top, best)
            if len(best) == self.top:
                self.needed[item] = -best[-1][0]

    def search(self, ball: Ball) -> None:
        """Visit the balls that may hold a better document for some item, the most promising first."""
        turn = count()
        waiting = [(0, next(turn), ball, np.arange(len(self.needed)), np.full(len(self.needed), np.inf))]
        while waiting:
            _, _, ball, items, bounds = heapq.heappop(waiting)
            items = items[bounds >= self.needed[items]]
            if not len(items):
                continue
            if not ball.halves:
                self.add(ball.vectors, items)
            for half in ball.halves:
                bounds = self.bounds(half, items)
                heapq.heappush(waiting, (-float((bounds / self.needed[items]).max()), next(turn), half, items, bounds))


def _ranked(counted: DataFrame, queries: list[Counter], weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """``item, doc_id, score``: the best documents of each task for each item, the items as numbers."""
    table = np.zeros((len(weights), len(queries)), "int64")
    for item, terms in enumerate(queries):
        for term, times in terms.items():
            table[term, item] = weights[term] * times

    def run(batches):
        rankings = Rankings(table, top)
        for batch in batches:
            doc_id, n, terms, times = batch.columns
            lengths = n.to_numpy()
            starts = terms.offsets.to_numpy().astype("int64")
            starts -= starts[0]
            held, values = terms.flatten().to_numpy(), times.flatten().to_numpy().astype("int64")
            norm = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_docs // n_terms
            values = 1_000_000_000 * values // (1000 * values + 8 * np.repeat(norm, np.diff(starts)))
            rankings.search(Ball(Vectors(doc_id.to_numpy(), starts, held, values), rankings.scale))
        found = [(item, doc, -score) for item, best in enumerate(rankings.best) for score, doc in best]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3, schema=_FOUND)

    # Documents without any of the terms score 0.
    return counted.where("size(terms) > 0").mapInArrow(run, from_arrow_schema(_FOUND))


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    turn_bytes: int = TURN_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Rank all documents for each item by the terms that they share.

    Returns ``item_id, rank, doc_id, score`` for the ``top`` documents with a score
    above 0, equal scores by document ID. Rare terms count more, repeats in a
    document ever less, and long documents less than short ones. A null text has no
    terms; a document without an ID is left out. An item that occurs twice gets two rankings, and so does a document that
    occurs twice two ranks. Items are ranked in turns of about ``turn_bytes`` of their
    text, each of which reads the documents once.
    """
    texts = documents(docs, id_column, text_column).where(F.col(id_column).isNotNull())
    asked = materialize(items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")), "items")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = math.ceil(size / turn_bytes) or 1
    found = []
    for turn in range(turns):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).collect()
        vocabulary: dict[bytes, int] = {}
        queries = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in split_terms((row.text or "").encode())) for row in rows]
        counted = materialize(term_counts(texts, vocabulary), "term-counts")
        n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        weights = np.zeros(len(vocabulary), "int64")
        # One row per distinct term of this turn's items.
        for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
        names = docs.sparkSession.createDataFrame(
            [(i, row.item_id) for i, row in enumerate(rows)], f"item long, item_id {asked.schema['item_id'].dataType.simpleString()}"
        )
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = _ranked(counted, queries, weights, n_docs, n_terms, top).withColumn("rank", F.row_number().over(order))
        found.append(best.where(F.col("rank") <= top).join(names, "item").select("item_id", "rank", "doc_id", "score"))
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.union(more)
    return ranked
