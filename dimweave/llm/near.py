"""Near duplicates: an exact Jaccard join of word-shingle sets.

Two sets that are similar differ in few shingles. Hash all shingles into more
segments than that: the sets then agree on all but that many segments, so some
segment has the same content in both. How many segments there are depends on
the size band of the larger set. Each set is indexed by a subset of its
segments, the cheapest ones, just large enough that similar sets must meet in
one. Sets that meet are first compared by small bitmaps, which rule out most
pairs for certain. Only sets that may be similar are then compared exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dimweave.llm.components import connected_components
from dimweave.llm.texts import documents, map_texts, slices
from dimweave.workspace import materialize

WORDS = 5
#: Percent of the union that two linked sets share at least.
SIMILARITY = 75
#: Documents from which common shingles are learnt. They only guide which segments are indexed, never the result.
SAMPLE = 2_000
_COMMON_IN = 4
#: Segments per band, as a multiple of those that similar sets may differ in.
_SPARE = 1.25
#: Shingles of the sets in one block, about. Each set counts for some more, as blocks of many small sets also take time.
BLOCK = 1 << 17
SET_COST = 100
#: The same for blocks of bitmaps, which are much smaller and quicker to compare.
BITMAP_BLOCK = 1 << 20
#: Shingles that a comparison of two blocks lays out at a time.
COLUMNS = 1 << 12

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], "uint64")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[1]
    return x ^ (x >> np.uint64(29))


def words_of(text: str) -> list[str]:
    """The words of a text, with only A-Z in lower case."""
    return _WORD.findall(text.encode().lower().decode())


def shingle_set(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct five-word shingles; a shorter text is one shingle."""
    words = words_of(text)
    if not words:
        return np.empty(0, "uint64")
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    width = min(WORDS, len(hashes))
    rows = len(hashes) - width + 1
    sums = np.full(rows, width, "uint64")
    for k in range(width):
        sums = _mix(sums * _ODD[4] + hashes[k : k + rows])
    return np.unique(sums)


def set_class(shingles: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _most_differing(size: int, other: int, similarity: int) -> int:
    """Shingles in only one of two linked sets of these sizes, at most."""
    return (size + other) * (100 - similarity) // (100 + similarity)


def segment_keys(shingles: np.ndarray, common: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Index keys of a set: two sets with at least this similarity share one, unless they are equal.

    A band holds the pairs whose larger set has from 2**b to 2**(b+1)-1
    shingles, so a set may belong to two. In a band, linked sets agree on all
    but d of the segments. Ordered alike in both, their first d+1 segments then
    have one in common. Segments with many uncommon shingles come first.
    """
    size = len(shingles)
    largest = size * 100 // similarity
    keys = []
    for band in range(size.bit_length() - 1, largest.bit_length()):
        end = 1 << (band + 1)
        differing = _most_differing(size, min(largest, end - 1), similarity)
        if differing == 0:
            continue
        segments = int(_SPARE * (_most_differing(end - 1, end - 1, similarity) + 1)) + 1
        segment = (_mix(shingles * _ODD[0]) >> np.uint64(32)) % np.uint64(segments)
        order = np.argsort(segment, kind="stable")
        starts = np.flatnonzero(np.diff(segment[order], prepend=np.uint64(segments)))
        content, rare = np.zeros(segments, "uint64"), np.zeros(segments, "uint64")
        filled = segment[order][starts].astype("int64")
        content[filled] = np.add.reduceat(_mix(shingles[order] ^ _ODD[2]), starts)
        at = np.minimum(np.searchsorted(common, shingles), max(0, len(common) - 1))
        uncommon = (common[at] != shingles) if len(common) else np.ones(size, bool)
        rare[filled] = np.add.reduceat(uncommon[order].astype("uint64"), starts)
        names = _mix(content + np.arange(segments, dtype="uint64") * _ODD[3] + np.uint64(band))
        ranked = ((np.uint64(255) - np.minimum(rare, np.uint64(255))) << np.uint64(56)) | (names >> np.uint64(8))
        keys.append(np.partition(ranked, differing)[: differing + 1])
    return np.concatenate(keys) if keys else np.empty(0, "uint64")


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A set's bitmap in 64-bit words: four to eight bits for each shingle, set where one falls."""
    bits = max(64, 4 << len(shingles).bit_length())
    filled = np.zeros(bits, bool)
    filled[(_mix(shingles ^ _ODD[3]) % np.uint64(bits)).astype("int64")] = True
    return np.packbits(filled, bitorder="little").view("uint64")


def _common_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles that several sets of a bounded sample share, sorted."""
    step = max(1, texts.count() // SAMPLE)
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)
    schema = pa.schema([("name", pa.int64()), ("shingle", pa.int64())])

    def start():
        def function(_, texts):
            sets = {set_class(s): s for s in (shingle_set(text or "") for text in texts)}
            names = np.repeat(np.array(list(sets), "int64"), [len(s) for s in sets.values()])
            return {"name": names, "shingle": np.concatenate(list(sets.values())).view("int64")}

        return function

    shared = map_texts(sample, start, schema).distinct().groupBy("shingle").count().where(F.col("count") >= _COMMON_IN)
    return np.sort(shared.select("shingle").toPandas()["shingle"].to_numpy("int64").view("uint64"))


def _index(texts: DataFrame, similarity: int) -> DataFrame:
    """``doc_id, n_shingles, name, keys, bits``: each set, with keys and bitmap unless its task has already met an equal set."""
    common = texts.sparkSession.sparkContext.broadcast(_common_shingles(texts))
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("name", pa.int64()), ("keys", pa.list_(pa.int64())), ("bits", pa.binary())]
    )

    def start():
        seen = set()  # one number for each document of this task

        def index(name, shingles):
            if name in seen or not len(shingles):
                return None, None
            seen.add(name)
            return segment_keys(shingles, common.value, similarity).view("int64"), bitmap(shingles).tobytes()

        def function(doc_ids, texts):
            sets = [shingle_set(text or "") for text in texts]
            names = list(map(set_class, sets))
            keys, bits = zip(*map(index, names, sets))
            return {"doc_id": doc_ids, "n_shingles": list(map(len, sets)), "name": names, "keys": keys, "bits": bits}

        return function

    return map_texts(texts, start, schema)


def _meetings(members: DataFrame) -> DataFrame:
    """``hub, name``: sets that share an index key meet at the same hub, the key's set with the smallest name."""
    hubbed = pa.schema([("hub", pa.int64()), ("name", pa.int64())])

    def meet(batches):
        # Rows come sorted: a key's smallest name is its first, and remains its hub in later batches.
        last_key = last_hub = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, names = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            starts = np.append(True, keys[1:] != keys[:-1])
            hubs = names[np.maximum.accumulate(np.where(starts, np.arange(len(keys)), 0))]
            if keys[0] == last_key:
                hubs[keys == last_key] = last_hub
            last_key, last_hub = keys[-1], hubs[-1]
            met = hubs != names
            yield pa.RecordBatch.from_arrays([pa.array(hubs[met]), pa.array(names[met])], schema=hubbed)

    keyed = members.select(F.explode("keys").alias("key"), "name").repartition("key").sortWithinPartitions("key", "name")
    return keyed.mapInArrow(meet, from_arrow_schema(hubbed)).distinct()


def maybe_similar(bitmaps: list[np.ndarray], sizes: list[int], similarity: int = SIMILARITY) -> np.ndarray:
    """For each set, the position of the first set that a chain of possible links joins it to.

    A bit that only one of two bitmaps has comes from a shingle that only one
    of the sets has. So many fewer can be in both, and too few rule a link out.
    The wider of two bitmaps is folded to the width of the other.
    """
    sizes, widths = np.array(sizes), np.array(list(map(len, bitmaps)))
    count = lambda bits: np.bitwise_count(bits).sum(-1, dtype="int64")
    folded, spare = {}, {}  # by own and compared width: bitmaps, and how many shingles more than bits each set has
    for width in np.unique(widths).tolist():
        own = np.stack([bits for bits in bitmaps if len(bits) == width])
        for narrow in np.unique(widths[widths <= width]).tolist():
            folded[width, narrow] = np.bitwise_or.reduce(own.reshape(len(own), -1, narrow), axis=1)
            spare[width, narrow] = sizes[widths == width] - count(folded[width, narrow])
    place = np.empty(len(bitmaps), "int64")
    left = {}  # by width: positions not reached yet
    for width in np.unique(widths).tolist():
        left[width] = np.flatnonzero(widths == width)
        place[left[width]] = np.arange(len(left[width]))
    first = np.full(len(bitmaps), -1)
    for root in range(len(bitmaps)):
        if first[root] >= 0:
            continue
        first[root], reached = root, [root]
        while reached:
            at = reached.pop()
            for width, others in left.items():
                others = others[first[others] < 0]
                own, other = ((w, min(width, int(widths[at]))) for w in (int(widths[at]), width))
                both = count(folded[other][place[others]] & folded[own][place[at]])
                shared = both + np.minimum(spare[other][place[others]], spare[own][place[at]])
                linked = (100 + similarity) * shared >= similarity * (sizes[others] + sizes[at])
                first[others[linked]] = root
                reached += others[linked].tolist()
                left[width] = others[~linked]
    return first


def similar_sets(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """For each set, the position of the first set that a chain of links within the list joins it to."""
    sizes = np.array([len(shingles) for shingles in sets])
    if len(sets) == 2:
        both = np.sort(np.concatenate(sets))
        shared = int((both[1:] == both[:-1]).sum())
        return np.array([0, 0 if 100 * shared >= similarity * (len(both) - shared) else 1])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    several = times > 1
    shared = several[column]
    row, column = row[shared], (np.cumsum(several) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(several.sum()), COLUMNS):
        low, high = np.searchsorted(column, (start, start + COLUMNS))
        holds = np.zeros((len(sets), min(COLUMNS, int(several.sum()) - start)), "float32")
        holds[row[low:high], column[low:high] - start] = 1
        common += holds @ holds.T
    linked = (100 + similarity) * common >= similarity * np.add.outer(sizes, sizes)
    del common
    first = np.full(len(sets), -1)
    for root in range(len(sets)):
        if first[root] >= 0:
            continue
        first[root], reached = root, np.array([root])
        while len(reached):
            reached = np.flatnonzero(linked[reached].any(0) & (first < 0))
            first[reached] = root
    return first


def _joined(meetings: DataFrame, sets: DataFrame, block_size: int, join: Callable) -> DataFrame:
    """``hub, name``: which sets of each hub ``join`` joins, each with the smallest name among them.

    ``sets`` has ``name, n, content``, and ``join`` gets the contents and sizes
    of sets. A hub's sets are dealt to blocks of bounded size, and each two
    blocks are compared in one step, so a hub of any size is spread over many
    tasks.
    """
    hubs = meetings.select("hub").distinct()
    sized = meetings.union(hubs.select("hub", F.col("hub").alias("name"))).join(sets.select("name", "n"), "name")
    blocks = sized.groupBy("hub").agg(F.ceil(F.sum(F.col("n") + SET_COST) / block_size).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    dealt = sized.join(blocks, "hub").withColumn("block", block).withColumn("other", F.explode(others))
    dealt = dealt.select("name", F.xxhash64("hub", F.least("block", "other"), F.greatest("block", "other")).alias("step"))
    schema = pa.schema([("hub", pa.int64()), ("name", pa.int64())])

    def compare(batches):
        step, names, sizes, held, found = None, [], [], [], []

        def finish():
            if len(held) > 1:
                for own, first in enumerate(join(held, sizes).tolist()):
                    if first != own:
                        found.append((names[first], names[own]))

        def joined():
            hubs, joined = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(hubs, pa.int64()), pa.array(joined, pa.int64())], schema=schema)

        for batch in batches:
            for at, name, size, content in zip(*(column.to_pylist() for column in batch.columns)):
                if at != step:
                    finish()
                    step, names, sizes, held = at, [], [], []
                names.append(name)
                sizes.append(size)
                held.append(np.frombuffer(content, "uint64"))
            yield joined()
            found = []
        finish()
        yield joined()

    placed = dealt.join(sets, "name").select("step", "name", "n", "content")
    return placed.repartition("step").sortWithinPartitions("step", "name").mapInArrow(compare, from_arrow_schema(schema)).distinct()


def near_duplicates(
    docs: DataFrame, similarity: int = SIMILARITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents that links of similar shingle sets connect.

    Two documents link when their sets share at least ``similarity`` percent of
    their union. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ID that links lead to. Texts that are null or have no word link
    with nothing.

    Equal sets count as one. Sets that meet at a key also meet at its hub. A
    hub's sets are compared in blocks, first by bitmaps. Those that may be
    similar meet again, whole, and only what they join is kept.
    """
    texts = documents(docs, id_column, text_column)
    members = materialize(_index(texts, similarity), "shingle-sets")
    bitmaps = members.where("bits IS NOT NULL").groupBy("name").agg(F.first("n_shingles").alias("n"), F.first("bits").alias("content"))
    maybe = partial(maybe_similar, similarity=similarity)
    meetings = materialize(_joined(materialize(_meetings(members), "meetings"), bitmaps, BITMAP_BLOCK, maybe), "near-meetings")

    first = members.groupBy("name").agg(F.min("doc_id").alias("doc_id"))
    chosen = meetings.select("name").union(meetings.select("hub")).distinct().join(first, "name")
    kept = pa.schema([("name", pa.int64()), ("n", pa.int64()), ("content", pa.binary())])

    def keep():
        def function(_, texts, names):
            sets = [shingle_set(text) for text in texts]
            return {"name": names, "n": list(map(len, sets)), "content": [s.tobytes() for s in sets]}

        return function

    sets = materialize(map_texts(texts.join(chosen, "doc_id").select("doc_id", "text", "name"), keep, kept), "sets")

    links = _joined(meetings, sets, BLOCK, lambda held, _: similar_sets(held, similarity))
    labels = connected_components(links.select(F.col("hub").alias("a"), F.col("name").alias("b")))
    grouped = members.join(labels, members["name"] == labels["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "name").alias("label")
    )
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "label").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
    )
