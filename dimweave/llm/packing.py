"""Packing documents into training sequences with a grouping genetic algorithm.

A packing is a list of bins. Crossover puts whole well-filled bins of one
packing into another, drops the bins that held the same documents, and
re-inserts the documents this displaced where they fit best. Documents are
dealt into groups; several islands evolve packings of each group apart and send
their best ones to a last crossover. Badly filled bins are then opened and
their documents packed again in fewer groups, until that hardly helps. No group
grows beyond its bound, however many documents are left.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.llm.chunks import ChunkTable, shared_chunks
from dimweave.llm.texts import documents, map_texts
from dimweave.llm.tokenizers import load_tokenizer
from dimweave.workspace import materialize

#: Pieces that are packed together; this bounds a task's work.
GROUP_PIECES = 4_000
ISLANDS = 2
POPULATION = 4
GENERATIONS = 6
#: A bin filled to this share is done and is not opened again.
WELL_FILLED = 0.995
#: If more than this share of the pieces is still in badly filled bins after a turn, other company will not fill them.
WORTH_REPACKING = 0.9

_PIECES = pa.schema(
    [(name, pa.int32() if name == "piece" else pa.int64()) for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
)


def cut_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns per piece its document, number, place in the document's IDs, length
    and the CRC-32 of its IDs as little-endian unsigned 32-bit integers. A null
    text counts as empty, so it has only the end ID.
    """
    texts = documents(docs, id_column, text_column)
    shared = shared_chunks(texts, tokenizer_path)

    def start():
        tokenizer = load_tokenizer(tokenizer_path)
        table = ChunkTable(tokenizer.encode, shared)
        end = end_id.to_bytes(4, "little")

        def function(doc_ids, texts):
            rows = []
            for doc_id, ids in zip(doc_ids, table.ids([tokenizer.split(text or "") for text in texts])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            return dict(zip(_PIECES.names, map(list, zip(*rows)))) if rows else {name: [] for name in _PIECES.names}

        return function

    return map_texts(texts, start, _PIECES)


def best_fit(lengths: list[int], items: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Add ``items``, longest first, each to the bin with the least room that is enough."""
    bins = [list(b) for b in bins]
    room = sorted((capacity - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for item in sorted(items, key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[item], -1))
        space, k = room.pop(at) if at < len(room) else (capacity, len(bins))
        if k == len(bins):
            bins.append([])
        bins[k].append(item)
        insort(room, (space - lengths[item], k))
    return bins


def crossover(lengths, receiver, giver, capacity: int, rng: random.Random) -> list[list[int]]:
    """``receiver`` with some of the well-filled bins of ``giver`` put in whole."""
    full = [b for b in giver if sum(lengths[i] for i in b) >= WELL_FILLED * capacity]
    injected = rng.sample(full, (len(full) + 1) // 2)
    taken = {i for b in injected for i in b}
    kept = [b for b in receiver if taken.isdisjoint(b)]
    displaced = [i for b in receiver if not taken.isdisjoint(b) for i in b if i not in taken]
    return best_fit(lengths, displaced, injected + kept, capacity)


def _fitness(lengths, packing) -> tuple[int, int]:
    """Fewer bins first; then fuller full bins, which leave more room in the last ones."""
    return len(packing), -sum(sum(lengths[i] for i in b) ** 2 for b in packing)


def evolve(lengths: list[int], packings: list, capacity: int, generations: int, rng: random.Random):
    """Improve a population of packings; returns the best. Stops when no packing can have fewer bins."""
    least = -(-sum(lengths) // capacity)
    packings = sorted(packings, key=lambda p: _fitness(lengths, p))
    for _ in range(generations):
        if len(packings[0]) <= least or len(packings) < 2:
            break
        first, second = rng.sample(packings, 2)
        packings[-1] = crossover(lengths, first, second, capacity, rng)
        packings.sort(key=lambda p: _fitness(lengths, p))
    return packings[0]


def _first_packings(lengths, capacity: int, rng: random.Random):
    """Best-fit packings, the first by length and the others after a random part of the items."""
    items = list(range(len(lengths)))
    yield best_fit(lengths, items, [], capacity)
    for _ in range(POPULATION - 1):
        early = set(rng.sample(items, len(items) // 4))
        begun = best_fit(lengths, list(early), [], capacity)
        yield best_fit(lengths, [i for i in items if i not in early], begun, capacity)


def _pack_groups(pieces: DataFrame, groups: int, capacity: int, turn: int) -> DataFrame:
    """``doc_id, piece, length, group, bin, offset, filled`` of one round. Each turn deals the pieces anew."""
    island_type = "group int, island int, doc_id long, piece int, length long, bin int"

    def on_island(key, rows):
        rng = random.Random(int(key[1]))
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].tolist()
        best = evolve(lengths, list(_first_packings(lengths, capacity, rng)), capacity, GENERATIONS, rng)
        return rows.assign(bin=pd.Series({i: k for k, b in enumerate(best) for i in b}))

    def among_elites(_, rows):
        rows = rows.sort_values(["island", "doc_id", "piece"], ignore_index=True)
        elites = []
        for _, own in rows.groupby("island"):
            bins = defaultdict(list)
            for i, k in enumerate(own["bin"]):
                bins[k].append(i)
            elites.append(list(bins.values()))
        rows = rows[rows["island"] == 0].drop(columns="island")
        lengths = rows["length"].tolist()
        best = evolve(lengths, elites, capacity, GENERATIONS, random.Random(0))
        placed = {}
        for k, b in enumerate(best):
            offset = 0
            for i in b:
                placed[i] = k, offset
                offset += lengths[i]
        filled = [sum(lengths[i] for i in b) for b in best]
        rows["bin"], rows["offset"] = zip(*(placed[i] for i in range(len(rows))))
        return rows.assign(filled=[filled[k] for k in rows["bin"]])

    dealt = pieces.select(
        F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)).cast("int").alias("group"),
        F.explode(F.lit(list(range(ISLANDS)))).alias("island"),
        "doc_id",
        "piece",
        "length",
        F.lit(0).alias("bin"),
    )
    return (
        dealt.groupBy("group", "island")
        .applyInPandas(on_island, island_type)
        .groupBy("group")
        .applyInPandas(among_elites, "group int, doc_id long, piece int, length long, bin int, offset long, filled long")
    )


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack pieces (``doc_id, piece, length``) into as few sequences of ``capacity`` as it can.

    Adds ``sequence_id`` and ``offset``. The pieces of a sequence follow each
    other from offset 0 without gaps. ``pieces`` should be a written table, and
    ``doc_id`` and ``piece`` together must be distinct.
    """
    done, rest, turn = [], pieces.select("doc_id", "piece", "length"), 0
    left = pieces.count()
    groups = max(1, -(-left // group_pieces))
    while True:
        packed = materialize(_pack_groups(rest, groups, capacity, turn), "packing")
        open_bins = F.col("filled") < WELL_FILLED * capacity
        before, left = left, packed.where(open_bins).count() if groups > 1 else 0
        last = left > WORTH_REPACKING * before or not left
        final = F.lit(True) if last else ~open_bins
        number = (F.lit(turn).cast("long") * (1 << 56)) + F.col("group").cast("long") * (1 << 24) + F.col("bin")
        done.append(packed.where(final).select("doc_id", "piece", number.alias("sequence_id"), "offset"))
        if last:
            break
        rest, groups, turn = packed.where(open_bins), -(-left // group_pieces), turn + 1
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionAll(more)
    return pieces.join(placed, ["doc_id", "piece"])


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``cut_documents``, then ``pack_pieces``. IDs must be distinct."""
    pieces = materialize(cut_documents(docs, tokenizer_path, capacity, 1, id_column, text_column), "pieces")
    return pack_pieces(pieces, capacity)
