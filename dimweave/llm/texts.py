"""Running a Python function over whole texts, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Bytes of text that one call of a text function receives, unless a single text is longer.
SLICE_BYTES = 4 << 20


def documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The two columns that every operator works on, as ``doc_id`` and ``text``."""
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts (second column) hold about ``SLICE_BYTES``."""
    sizes = pa.compute.binary_length(batch.column(1)).fill_null(0).to_pylist()
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(docs: DataFrame, start: Callable, schema: pa.Schema) -> DataFrame:
    """Apply a function to slices of rows inside each task.

    ``start()`` runs once per task and returns the function, so models load
    once. The function gets one list per column of ``docs`` (the second column
    is the text) and returns a mapping of column name to values, with as many
    rows as it likes.
    """

    def run(batches):
        function = start()
        for batch in batches:
            for part in slices(batch):
                out = function(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_pydict(out, schema)

    return docs.mapInArrow(run, from_arrow_schema(schema))
