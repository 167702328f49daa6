"""Finding periodic runs: stretches of words that repeat one block over and over.

Squares (a block followed by itself) are caught while words are appended. On
each level ``s``, a power of two, every completed block of ``s`` words has a
catcher that watches for the same words between ``s`` and ``2 * s`` words later.
An appended word completes one window per level, and exactly one block lies at
such a distance before it, so catching costs one comparison per word and level.
Two neighbouring blocks caught at one distance make a square; comparing the words
around it extends it to a whole run. Comparisons on a level do not depend on each
other, so the words of many texts are appended at once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimweave.llm.texts import documents, map_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Shortest run in words, and in repetitions of its period.
MIN_WORDS, MIN_REPEATS = 6, 4


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers scattered over all 64 bits, each to one of its own."""
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ (numbers >> np.uint64(29))


def _equal_until(words: np.ndarray, at: int, period: int, step: int) -> int:
    """The first place from ``at`` on, in the direction of ``step``, whose word differs from the one a period later."""
    reach = 64
    while True:
        stop = min(at + reach, len(words) - period) if step > 0 else max(at - reach, -1)
        ours = np.arange(at, stop, step)
        differs = np.flatnonzero(words[ours] != words[ours + period])
        if len(differs):
            return int(ours[differs[0]])
        if len(ours) < reach:
            return stop
        at, reach = stop, reach * 2


def _squares(windows: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """``(start, period)`` of squares whose period is at least ``size`` and less than twice that.

    ``windows`` holds a hash of the ``size`` words from each place on.
    """
    later = windows[size:]
    block, offset = np.divmod(np.flatnonzero(later == np.repeat(windows[::size], size)[: len(later)]), size)
    # Blocks and distances in one ascending number, so that the next block's catch is looked up by search.
    catches = block * 2 * size + offset
    following = np.searchsorted(catches, catches + 2 * size)
    paired = catches[np.take(catches, following, mode="clip") == catches + 2 * size] if len(catches) else catches
    block, offset = np.divmod(paired, 2 * size)
    # Two distances from one pair of blocks have a common divisor that is a period too, caught on a lower level.
    alone = np.ones(len(block), bool)
    changes = block[1:] != block[:-1]
    alone[1:] &= changes
    alone[:-1] &= changes
    block, offset = block[alone], offset[alone]
    first = np.ones(len(block), bool)
    first[1:] = (block[1:] != block[:-1] + 1) | (offset[1:] != offset[:-1])
    for b, o in zip(block[first].tolist(), offset[first].tolist()):
        yield b * size, size + o


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """All runs among word numbers, as ``(start, length, period)`` by start, then period.

    A run is a stretch with smallest period ``period`` that no neighbouring word
    extends, of at least ``MIN_WORDS`` words and ``MIN_REPEATS`` periods.
    ``longest`` bounds the length of a run, if known. Blocks are compared by 64-bit
    hashes; one false match in about 10^19 comparisons could hide a run.
    """
    longest = longest or len(words)
    periods: dict[tuple[int, int], int] = {}
    windows, size = _mixed(words.astype("uint64") + np.uint64(1)), 1
    while size * MIN_REPEATS <= longest:
        for at, period in _squares(windows, size):
            if words[at] != words[at + period]:
                continue  # two blocks that only share their hash
            start = _equal_until(words, at, period, -1) + 1
            end = _equal_until(words, at, period, 1) + period
            if end - start >= max(MIN_WORDS, MIN_REPEATS * period):
                # Levels rise, so a run that is caught again at a multiple of its period keeps the smallest.
                periods.setdefault((start, end), period)
        windows = _mixed(_mixed(windows[:-size]) * np.uint64(2 * size + 1) + windows[size:])
        size *= 2
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def _runs_of_texts(texts: list[list[str]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, found among the words of all texts at once."""
    fresh = count()
    numbers: dict[str, int] = defaultdict(fresh.__next__)
    joined: list[int] = []
    starts = []
    for words in texts:
        starts.append(len(joined))
        joined.extend(map(numbers.__getitem__, words))
        joined.append(next(fresh))  # a number of its own, so that no run spans two texts
    found: list[list] = [[] for _ in texts]
    owner = 0
    for start, length, period in find_runs(np.array(joined, "int64"), max(map(len, texts), default=0)):
        while owner + 1 < len(starts) and starts[owner + 1] <= start:
            owner += 1
        found[owner].append((start - starts[owner], length, period))
    return found


def collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, with one period left of each run."""
    if not runs:
        return " ".join(words)
    change = np.zeros(len(words) + 1, "int64")
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    keep = np.cumsum(change[:-1]) == 0
    return " ".join(word for word, kept in zip(words, keep.tolist()) if kept)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the periodic runs of every whole text, and collapse them.

    Words are separated by ASCII white space. Returns one row per input row:
    ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from 0, ``length``
    and ``period`` in words, by start, then period) and ``collapsed``, the words
    without those that repeat an earlier period of a run, joined by single
    spaces. A null or blank text has no runs and collapses to an empty text.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])

    def start():
        def apply(ids, texts):
            words = [WORD.findall(text or "") for text in texts]
            runs = _runs_of_texts(words)
            return {
                "doc_id": ids,
                "n_words": [len(w) for w in words],
                "runs": [[dict(zip(("start", "length", "period"), r)) for r in of] for of in runs],
                "collapsed": [collapse_runs(w, r) for w, r in zip(words, runs)],
            }

        return apply

    return map_texts(documents(docs, id_column, text_column), start, schema)
