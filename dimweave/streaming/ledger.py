"""Append-only record of what each micro-batch wrote.

Every attempt at a micro-batch writes its outputs to new folders and then
appends one ledger row naming them.  A replayed batch (after a stop between
writing and committing the checkpoint) simply adds a newer row; readers take
the newest row per batch.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def attempt_folder(root: str, batch_id: int) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/batch-{batch_id:09d}/attempt-{stamp}-{uuid.uuid4().hex[:8]}"


def record(spark: SparkSession, ledger_path: str, batch_id: int, **values) -> None:
    """Append one row (batch_id, written_at, **values) to the ledger."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + uuid.uuid4().hex[:8]
    cols = {"batch_id": batch_id, "written_at": stamp, **values}
    schema = ", ".join(
        f"{k} {'bigint' if isinstance(v, int) else 'string'}" for k, v in cols.items()
    )
    spark.createDataFrame([tuple(cols.values())], schema).coalesce(1).write.mode("append").parquet(ledger_path)


def committed(spark: SparkSession, ledger_path: str, before: int | None = None) -> DataFrame | None:
    """The newest ledger row of each batch (of batches before ``before``), or None.

    None means that there is no ledger yet. A ledger that cannot be read raises,
    as a batch that ignored it would repeat IDs and lose earlier rows.
    """
    try:
        rows = spark.read.parquet(ledger_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    newest = Window.partitionBy("batch_id").orderBy(F.col("written_at").desc())
    return rows.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n")
