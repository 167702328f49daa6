"""Named queries that apply the corpus operators to the ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.exact import mark_exact_duplicates
from dimweave.llm.language import identify_languages, language_profiles
from dimweave.llm.lines import repeated_lines
from dimweave.llm.lm import score_texts
from dimweave.llm.near import near_duplicates
from dimweave.llm.packing import pack_documents
from dimweave.llm.pieces import piece_digests
from dimweave.llm.quality import quality_rules
from dimweave.llm.search import rank_documents
from dimweave.llm.secrets import scan_secrets
from dimweave.llm.token_counts import token_counts
from dimweave.llm.tokenizers import vocabulary_path
from dimweave.llm.warc import read_warc, write_warc
from dimweave.queries._io import table
from dimweave.workspace import scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def _fold(modulus: int) -> Column:
    """A document's fold, fixed by its ID, for holding rows out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by the quality rules."""
    return quality_rules(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from two folds of three."""
    docs = table(spark, tables_dir, "documents")
    profiles = language_profiles(docs, learn=_fold(3) != 1)
    found = identify_languages(docs, profiles)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "languages", "shares")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of all documents."""
    return token_counts(table(spark, tables_dir, "documents"), vocabulary_path(WORD_VOCABULARY))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents, as token counts and digests."""
    return piece_digests(table(spark, tables_dir, "documents"), vocabulary_path(PIECE_VOCABULARY))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents for secrets: counts per format, and the spans as text."""
    found = scan_secrets(table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "novel")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
        count("novel"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark exact duplicates among all documents."""
    return mark_exact_duplicates(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), vocabulary_path(WORD_VOCABULARY))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near duplicates among all documents."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a language model that learns from six folds of seven."""
    scores = score_texts(table(spark, tables_dir, "documents"), learn=_fold(7) != 2)
    return scores.withColumn("held_out", _fold(7) == 2)


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the lines of all documents that repeat an earlier one, but for a few words if they are long."""
    return repeated_lines(table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and read them back: sizes, digests, and which page repeats which."""
    path = scratch_path(spark, "archive")
    write_warc(table(spark, tables_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, r":(-?\d+)>$", 1).try_cast("long")
    return read_warc(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "intact",
    )


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten documents that come closest to each benchmark item."""
    return rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
