"""Removing lines that repeat an earlier line of the corpus, but for a few words.

An edit changes, adds or leaves out a word. Lines of less than 8 words must be
equal; from there on, one more edit is allowed each time the length doubles.

Lines that allow one edit are expanded into keys that such lines share: the line
with each word left blank, and with each word left out. Longer lines are cut
into one part more than they allow edits, so one part stays whole. It is looked
up in lines of similar length, near the place where it was. Most lookups find
nothing; a filter of all parts drops them where they are made. Lines that meet
at a key are checked word by word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dimweave.llm.near import _ODD, _mix
from dimweave.llm.texts import documents, map_texts
from dimweave.workspace import materialize

_KEYS = pa.schema([("key", pa.int64()), ("kind", pa.int8()), ("doc_id", pa.int64()), ("line_no", pa.int32())])
BLANK, SHORTER, WHOLE, PART, LOOKUP = range(5)
#: Words from which a line may differ in one word, and in two.
ONE_EDIT, TWO_EDITS = 8, 16
#: Bits of the filter of parts, which every task holds. If a corpus has more parts, more lookups pass it; none is lost.
FILTER_BITS = 1 << 27
#: 64-bit words of the filter in one row, when tasks put it together.
_PIECE = 1 << 12


def edits_allowed(size: int) -> int:
    """Edits that still make a repeat, by the words of the shorter line: 1 from 8 words, 2 from 16, 3 from 32."""
    return max(0, size.bit_length() - 3)


def _sums_before(terms: np.ndarray) -> np.ndarray:
    """For each row, the sums of its first 0, 1, 2 and so on terms."""
    return np.pad(np.cumsum(terms, axis=1, dtype="uint64"), ((0, 0), (1, 0)))


def edit_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of lines of one size, a row of word hashes each, and the kinds of the columns.

    Lines within one edit share a ``BLANK`` key, or a ``SHORTER`` with a ``WHOLE`` one.
    """
    n = hashes.shape[1]
    power = np.multiply.accumulate(np.full(n + 1, _ODD[1], "uint64"))
    terms = _mix(hashes) * power[:n]
    before = _sums_before(terms)
    whole = before[:, -1:]
    blank = whole - terms + _ODD[3] * np.arange(1, n + 1, dtype="uint64") * power[:n]
    after = (whole - before[:, 1:]) * np.uint64(pow(int(_ODD[1]), -1, 1 << 64))
    shorter = before[:, :-1] + after
    keys = np.concatenate((_mix(blank ^ _ODD[2]), _mix(shorter), _mix(whole)), axis=1)
    return keys.view("int64"), np.repeat(np.array([BLANK, SHORTER, WHOLE], "int8"), [n, n, 1])


@lru_cache(4096)
def _parts(size: int) -> tuple[np.ndarray, ...]:
    """Start, end, name and kind of the keys of a line with ``size`` words.

    A ``PART`` is named by the size of its line and its number. If an edit before
    or after a part moves it, the other edits must make up for the difference in
    size; this bounds where a ``LOOKUP`` has to search.
    """
    rows = []
    for other in range(size, TWO_EDITS - 1, -1):
        edits, longer = edits_allowed(other), size - other
        if longer > edits:
            break
        cuts = [other * i // (edits + 1) for i in range(edits + 2)]
        for i, (at, end) in enumerate(zip(cuts, cuts[1:])):
            name = other << 8 | i
            if not longer:
                rows.append((at, end, name, PART))
            first = max(at - i, at + longer - (edits - i), 0)
            last = min(at + i, at + longer + (edits - i), size - (end - at))
            rows += [(k, k + end - at, name, LOOKUP) for k in range(first, last + 1) if longer or k != at]
    starts, ends, names, kinds = np.array(rows, "int64").reshape(-1, 4).T
    return starts, ends, names.astype("uint64"), kinds.astype("int8")


def part_keys(hashes: np.ndarray, lookups: bool) -> tuple[np.ndarray, np.ndarray]:
    """The ``LOOKUP`` or the ``PART`` keys of lines of one size, a row of word hashes each, and the kinds of the columns.

    Of lines within the edits allowed, the longer has a ``LOOKUP`` or ``PART`` equal to a ``PART`` of the other.
    """
    n = hashes.shape[1]
    starts, ends, names, kinds = (column[_parts(n)[3] == (LOOKUP if lookups else PART)] for column in _parts(n))
    back = np.multiply.accumulate(np.append(np.uint64(1), np.full(n, pow(int(_ODD[1]), -1, 1 << 64), "uint64")))
    power = np.multiply.accumulate(np.append(np.uint64(1), np.full(n, _ODD[1], "uint64")))
    before = _sums_before(_mix(hashes) * power[:-1])
    content = (before[:, ends] - before[:, starts]) * back[starts]
    return _mix(_mix(content) ^ names * _ODD[3]).view("int64"), kinds


def edits_apart(one: list[str], two: list[str], most: int) -> int:
    """The least number of edits between two word lists, or ``most + 1`` if it is larger."""
    n, m = len(one), len(two)
    reach: dict[int, int] = {}  # by how far ``two`` is ahead: the words of ``one`` that so many edits get through
    for edits in range(most + 1):
        further = {}
        for ahead in range(max(-edits, -n), min(edits, m) + 1):
            at = max(reach.get(ahead, -1) + 1, reach.get(ahead - 1, -1), reach.get(ahead + 1, -1) + 1) if edits else 0
            at = min(at, n, m - ahead)
            while at < n and at + ahead < m and one[at] == two[at + ahead]:
                at += 1
            if at == n and at + ahead == m:
                return edits
            further[ahead] = at
        reach = further
    return most + 1


def _lines(texts: DataFrame) -> DataFrame:
    """``doc_id, line_no`` (from 1)``, line, words`` of every line that has a word."""
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    words = F.array_remove(F.split("line", r"[\x20\x09-\x0D]+"), "")
    return lines.select("doc_id", (F.col("line_no") + 1).alias("line_no"), "line", words.alias("words")).where("size(words) > 0")


def _part_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` with a bit for each ``PART`` key, put together in tasks."""
    bit = F.pmod("key", F.lit(FILTER_BITS))
    bits = keys.where(F.col("kind") == PART).select(F.shiftright(bit, 6).cast("int").alias("at"), (bit % 64).cast("int").alias("bit"))
    words = bits.groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))

    def piece(rows):
        filled = np.zeros(_PIECE, "int64")
        at = rows["at"].to_numpy()
        filled[at % _PIECE] = rows["bits"].to_numpy()
        return pa.table({"piece": pa.array([at[0] // _PIECE], pa.int32()), "bits": pa.array([filled.tobytes()], pa.binary())})

    bitmap = np.zeros((FILTER_BITS // 64 // _PIECE, _PIECE), "uint64")
    pieces = words.groupBy((F.col("at") / _PIECE).cast("int").alias("piece")).applyInArrow(piece, "piece int, bits binary")
    for row in pieces.collect():
        bitmap[row.piece] = np.frombuffer(row.bits, "uint64")
    return bitmap.ravel()


def _keys(lines: DataFrame, keys_of: Callable) -> DataFrame:
    """``key, kind, doc_id, line_no`` of all lines.

    ``keys_of`` gets the word hashes of lines of one size, a row each, and
    returns their keys, the kinds of the columns and which keys to keep.
    """

    def start():
        def function(doc_ids, lines, numbers):
            words = [line.split("\x00") for line in lines]
            sizes = np.array(list(map(len, words)))
            hashes = pd.util.hash_array(np.array([word for line in words for word in line], object), categorize=False)
            starts = np.cumsum(sizes) - sizes
            found = [(np.empty(0, "int64"), np.empty(0, "int8"), np.empty(0, "int64"))]
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                for keys, kinds, kept in keys_of(hashes[starts[rows, None] + np.arange(size)]):
                    row, column = np.nonzero(kept)
                    found.append((keys[row, column], kinds[column], rows[row]))
            keys, kinds, rows = map(np.concatenate, zip(*found))
            return {"key": keys, "kind": kinds, "doc_id": np.array(doc_ids, "int64")[rows], "line_no": np.array(numbers, "int32")[rows]}

        return function

    return map_texts(lines, start, _KEYS)


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every line with an earlier line of the corpus that is equal or within the edits that its length allows.

    Earlier means a smaller document ID, or the same document and a smaller line
    number; IDs must be distinct. Returns ``doc_id, line_no``, the earliest such
    line found as ``keep_doc_id, keep_line_no``, and ``edits``, how many words
    apart they are. White space does not count. Lines without a word, and null
    texts, never repeat.
    """
    texts = documents(docs, id_column, text_column)
    place = F.struct("doc_id", "line_no")
    # One edit leaves the first or the last half of the words as they were.
    size = F.size("words")
    halves = [(size / 2).cast("int"), ((size - 1) / 2).cast("int")]
    ends = [F.xxhash64(F.lit(k), F.slice("words", *part)) for h in halves for k, part in enumerate(((F.lit(1), h), (size - h + 1, h)))]
    lines = materialize(
        _lines(texts).select(
            "doc_id",
            "line_no",
            F.xxhash64("words").alias("h1"),
            F.xxhash64(F.lit(1), "words").alias("h2"),
            F.when(size.between(ONE_EDIT, TWO_EDITS), F.array_distinct(F.array(*ends))).alias("ends"),
            (size >= TWO_EDITS).alias("long"),
        ),
        "lines",
    )
    firsts = materialize(
        lines.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "line_no", "ends", "long")).alias("first")).select("h1", "h2", "first.*"), "first-lines"
    )
    ended = firsts.select(F.explode("ends").alias("end"), place.alias("place"))
    shared = ended.groupBy("end").agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low < high").select("end")
    near = ended.join(shared, "end").select("place.*").unionAll(firsts.where("long").select("doc_id", "line_no")).distinct()

    def edits_and_parts(hashes):
        size = hashes.shape[1]
        if ONE_EDIT <= size <= TWO_EDITS:
            keys, kinds = edit_keys(hashes)
            yield keys, kinds, np.ones(keys.shape, bool)
        if size >= TWO_EDITS:
            keys, kinds = part_keys(hashes, lookups=False)
            yield keys, kinds, np.ones(keys.shape, bool)

    def lookups(hashes):
        if hashes.shape[1] >= TWO_EDITS:
            keys, kinds = part_keys(hashes, lookups=True)
            bits = keys.view("uint64") % np.uint64(FILTER_BITS)
            yield keys, kinds, (parts.value[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1

    open_lines = materialize(
        _lines(texts)
        .select("doc_id", F.array_join("words", "\x00").alias("line"), "line_no")
        .join(near, ["doc_id", "line_no"])
        .select("doc_id", "line", "line_no"),
        "near-lines",
    )
    keys = materialize(_keys(open_lines, edits_and_parts), "edit-keys")
    parts = docs.sparkSession.sparkContext.broadcast(_part_filter(keys))
    single = keys.where(F.col("kind") <= WHOLE)
    earliest = lambda kind: F.min(F.when(F.col("kind") == kind, place))
    met = single.groupBy("key").agg(
        F.count("*").alias("n"), earliest(BLANK).alias("blank"), earliest(SHORTER).alias("shorter"), earliest(WHOLE).alias("whole")
    )
    other = F.when(F.col("kind") == BLANK, F.col("blank")).when(F.col("kind") == SHORTER, F.col("whole")).otherwise(F.col("shorter"))
    one_edit = single.join(met.where("n > 1"), "key").select(place.alias("place"), other.alias("keep")).where("keep < place")
    part = keys.where(F.col("kind") == PART).select("key", place.alias("one"))
    lookup = part.withColumnRenamed("one", "two").unionAll(_keys(open_lines, lookups).select("key", place.alias("two")))
    more_edits = part.join(lookup, "key").where("one <> two").select(F.greatest("one", "two").alias("place"), F.least("one", "two").alias("keep"))
    pairs = one_edit.unionAll(more_edits).distinct()
    line_at = lambda name: open_lines.select(place.alias(name), F.col("line").alias(f"line_{name}"))
    compared = pairs.join(line_at("place"), "place").join(line_at("keep"), "keep")
    checked = pa.schema(
        [(n, t) for side in ("", "keep_") for n, t in ((f"{side}doc_id", pa.int64()), (f"{side}line_no", pa.int32()))] + [("edits", pa.int32())]
    )

    def compare(batches):
        for batch in batches:
            edits, keep = [], []
            for one, two in zip(*(column.to_pylist() for column in batch.columns[4:])):
                one, two = one.split("\x00"), two.split("\x00")
                most = edits_allowed(min(len(one), len(two)))
                edits.append(edits_apart(one, two, most))
                keep.append(edits[-1] <= most)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(edits, pa.int32())], schema=checked).filter(pa.array(keep, pa.bool_()))

    edited = (
        compared.select(
            "place.doc_id", "place.line_no", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"), "line_place", "line_keep"
        )
        .mapInArrow(compare, from_arrow_schema(checked))
        .groupBy("doc_id", "line_no")
        .agg(F.min(F.struct("keep_doc_id", "keep_line_no", "edits")).alias("keep"))
        .select("doc_id", "line_no", "keep.*")
    )
    kept = firsts.join(edited, ["doc_id", "line_no"], "left").select(
        "h1",
        "h2",
        F.coalesce("keep_doc_id", "doc_id").alias("keep_doc_id"),
        F.coalesce("keep_line_no", "line_no").alias("keep_line_no"),
        F.coalesce("edits", F.lit(0)).alias("edits"),
    )
    return (
        lines.join(kept, ["h1", "h2"])
        .where("doc_id <> keep_doc_id OR line_no <> keep_line_no")
        .select("doc_id", "line_no", "keep_doc_id", "keep_line_no", "edits")
    )
