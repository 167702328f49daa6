"""Streaming count of plays per UTC hour window and subscription level.

Rows are windowed by their own time, not their arrival. Every window stays
open, however late a row is: the state is one row per hour and level.  The query runs in update mode and each micro-batch
merges the changed counts into a keyed Parquet table (a new version per
batch, recorded in an append-only ledger).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave import spec as S
from dimweave.functions import epoch_ms_to_timestamp
from dimweave.operators.merge import upsert_keyed
from dimweave.plans import music as M
from dimweave.streaming import ledger


def hourly_counts(plays: DataFrame) -> DataFrame:
    """``window_start, level, plays`` per one-hour window (streaming or batch)."""
    # Hour windows are aligned to the epoch, so they are UTC hours, and their start is turned back into a UTC
    # wall-clock TIMESTAMP_NTZ through epoch milliseconds.
    timed = plays.withColumn("event_time", F.timestamp_millis("ts"))
    return (
        timed.groupBy(F.window("event_time", "1 hour").alias("w"), "level")
        .agg(F.count(F.lit(1)).alias("plays"))
        .select(epoch_ms_to_timestamp(F.unix_millis("w.start")).alias("window_start"), "level", "plays")
    )


def count_plays_hourly(
    spark: SparkSession,
    logs_root: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    glob: str = "*.json",
):
    """Start the stream; returns the running query (``availableNow`` trigger).

    Each micro-batch merges its updated counts into the previous version of
    the counts table and writes the result as a new version named in an
    append-only ledger; a replayed batch writes an identical newer version.
    """
    stream = (
        spark.readStream.schema(S.PLAY_LOG.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .json(logs_root)
    )
    counts = hourly_counts(M.plays(stream))
    ledger_path = f"{table_path.rstrip('/')}/_ledger"

    def merge(batch: DataFrame, batch_id: int) -> None:
        earlier = ledger.committed(spark, ledger_path, before=batch_id)
        last = earlier.orderBy(F.col("batch_id").desc()).limit(1).collect() if earlier is not None else []
        if not last:
            merged = batch
        else:
            previous = spark.read.parquet(last[0]["path"])
            merged = upsert_keyed(previous, batch.withColumn("_b", F.lit(1)), ["window_start", "level"], ["_b"])
        folder = ledger.attempt_folder(f"{table_path}/data", batch_id)
        merged.select("window_start", "level", "plays").write.mode("errorifexists").parquet(folder)
        ledger.record(spark, ledger_path, batch_id, path=folder)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The counts table as of the latest batch."""
    rows = ledger.committed(spark, f"{table_path.rstrip('/')}/_ledger")
    last = rows.orderBy(F.col("batch_id").desc()).limit(1).collect()
    return spark.read.parquet(last[0]["path"])
