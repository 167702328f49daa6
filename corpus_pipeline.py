"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last return the columns of ``documents``. ``run`` writes each stage's
result and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.exact import mark_exact_duplicates
from dimweave.llm.language import identify_languages, language_profiles
from dimweave.llm.near import near_duplicates
from dimweave.llm.packing import pack_documents
from dimweave.llm.queries import WORD_VOCABULARY
from dimweave.llm.secrets import scan_secrets
from dimweave.llm.tokenizers import vocabulary_path
from dimweave.workspace import materialize


#: Share of a text that its main language makes up at least.
MAIN_LANGUAGE = 0.65


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ID is among ``ids``."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep texts that are mainly in one language, which replaces ``lang``.

    Texts that are null, empty or without a letter go, and so do mixtures in which no
    language makes up ``MAIN_LANGUAGE`` of the text. If no document has a ``lang`` to learn from, none is found, and ``lang`` stays as it is.
    Later stages tell documents apart by ID. One row of each ID stays, so a repeated row
    counts once, and rows without an ID go.
    """
    found = identify_languages(docs, language_profiles(docs)).select(
        "doc_id", F.expr("nullif(lang_pred, 'und')").alias("_found"), F.col("score").alias("_share")
    )
    written = docs.where(F.col("text").rlike(r"\p{L}")).dropDuplicates(["doc_id"])
    named = written.join(found.dropDuplicates(["doc_id"]), "doc_id")
    named = named.where(F.col("_found").isNull() | (F.col("_share") >= MAIN_LANGUAGE))
    return named.withColumn("lang", F.coalesce("_found", "lang")).select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of equal texts."""
    return _only(docs, mark_exact_duplicates(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _only(docs, near_duplicates(docs).where("doc_id = component_id"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each secret by ``[secret]``; ``n_chars`` follows."""
    found = scan_secrets(docs, mask="[secret]").where("masked IS NOT NULL").select("doc_id", F.col("masked").alias("_masked"))
    changed = docs.join(found, "doc_id", "left").withColumn("text", F.coalesce("_masked", "text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("_masked").isNull(), F.col("n_chars")).otherwise(F.length("_masked")))
    return changed.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 4096 tokens."""
    return pack_documents(docs, vocabulary_path(WORD_VOCABULARY))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
