"""Exact de-duplication through an extendible-hash index on shared files.

A text's address is a hash of its normalised form. The index is a set of
buckets, each owning a range of addresses; a directory points from address
prefixes to buckets. A bucket with too many addresses is split, and the
directory doubles where a split needs longer prefixes. Texts that share an
address form a chain, whose links differ in their bytes.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimweave.llm.texts import documents
from dimweave.workspace import materialize

#: Addresses that a bucket holds before it is split.
CAPACITY = 1 << 20


def normalised(text: Column) -> Column:
    """A text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _prefix(address: Column, bits: int) -> Column:
    return F.lit(0) if bits == 0 else F.shiftrightunsigned(address, 64 - bits).cast("int")


def build_directory(addresses: DataFrame, capacity: int = CAPACITY) -> list[int]:
    """Pointers from address prefixes to bucket numbers; the length is a power of two.

    Addresses are counted once, by prefixes a few bits longer than even buckets
    need. The directory then starts with one bucket and doubles until no bucket
    holds more than ``capacity`` addresses, or those prefixes are used up. Its
    length is at most 32 times the number of addresses over the capacity, and
    at least 16.
    """
    distinct = addresses.select("address").distinct()
    bits = 4 + max(0, ceil(log2(max(1, distinct.count()) / capacity)))
    counted = dict(distinct.groupBy(_prefix(F.col("address"), bits).alias("prefix")).count().collect())
    counts = [counted.get(prefix, 0) for prefix in range(1 << bits)]

    directory, number = [0] * len(counts), 0

    def place(start: int, end: int) -> None:
        nonlocal number
        if end - start > 1 and sum(counts[start:end]) > capacity:
            middle = (start + end) // 2
            place(start, middle)
            place(middle, end)
        else:
            directory[start:end] = [number] * (end - start)
            number += 1

    place(0, len(counts))
    return directory


def mark_exact_duplicates(
    docs: DataFrame, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Find documents whose texts are equal but for white space.

    Returns one row per document: ``keep_id``, the smallest ID among its equals;
    ``group_size``; ``kept``; ``text_sha256`` of the normalised text; and the
    ``bucket`` and ``link`` (from 1) where the index holds that text. Null and
    empty texts are equal to each other.
    """
    texts = documents(docs, id_column, text_column).select("doc_id", normalised(F.col("text")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("address"), "text")
    keys = materialize(texts.select("doc_id", "address", F.sha2("text", 256).alias("text_sha256")), "addresses")

    directory = build_directory(keys, capacity)
    bits = int(log2(len(directory)))
    # Grouping by the text itself compares bytes. Equal texts merge before they are shuffled.
    links = (
        texts.groupBy("address", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("address", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        .withColumn("bucket", F.get(F.lit(directory), _prefix(F.col("address"), bits)))
    )
    # The task that owns a bucket orders each of its chains; a chain is as long as its address has texts.
    chains = (
        links.repartition("bucket")
        .groupBy("bucket", "address")
        .agg(F.sort_array(F.collect_list(F.struct("keep_id", "text_sha256", "group_size"))).alias("chain"))
        .select("bucket", "address", F.posexplode("chain").alias("link", "entry"))
        .select("bucket", "address", (F.col("link") + 1).alias("link"), "entry.*")
    )
    index = materialize(chains, "exact-index")
    return keys.join(index, ["address", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
        "bucket",
        "link",
    )
