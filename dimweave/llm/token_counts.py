"""Token counts from distinct pre-tokens, without building any document's IDs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dimweave.llm.texts import documents
from dimweave.llm.tokenizers import load_tokenizer
from dimweave.llm.word_sums import HEAD_WORDS, sum_over_words, word_counts
from dimweave.workspace import materialize


def token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 2048,
    head_words: int = HEAD_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Count the tokens of every whole text.

    Each distinct white-space-delimited pre-token of the corpus is encoded once;
    its number of tokens is then joined to the documents' pre-token frequencies
    and summed. Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit``. A null text counts as empty. IDs must be distinct.
    """
    texts = documents(docs, id_column, text_column)
    split = lambda: load_tokenizer(tokenizer_path).split
    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("n_tokens", pa.float64())])

    def count(batches):
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            sizes = [float(len(ids)) for ids in tokenizer.encode(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.float64())], schema=schema)

    words = materialize(word_counts(texts, split).mapInArrow(count, from_arrow_schema(schema)), "token-counts")
    sums = sum_over_words(texts.withColumn("text", F.coalesce("text", F.lit(""))), words, split, head_words)
    sizes = texts.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sizes.join(sums, "doc_id").select(
        "doc_id",
        "n_bytes",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
