"""File-stream ingestion of the play log into the upsert star schema.

New log files are picked up by a Structured Streaming file source with a
declared schema, a bounded number of files per micro-batch, and each batch
is handled by ``foreachBatch``:

* fact rows are built as :func:`dimweave.plans.music.songplays_upsert` does,
  with IDs starting after the largest ID of all earlier batches;
* users are merged as :func:`dimweave.operators.merge.upsert_columns` does,
  starting from the previous batch's version of the table.

Both outputs of an attempt go to new folders named in an append-only ledger
(:mod:`dimweave.streaming.ledger`), and each is computed only from earlier
batches, so a replayed batch (after a stop between writing and committing
the checkpoint) produces the same rows, no play is lost or doubled, and
nothing is deleted.  Progress lives in the checkpoint folder; restarting with
the same folder skips committed files.

Both outputs need the same plays, so a batch's log files are parsed once and its
plays kept on the executors' disks until the batch is written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimweave import spec as S
from dimweave.operators.merge import upsert_columns
from dimweave.plans import music as M
from dimweave.streaming import ledger

#: What the fact and the users take from a log line.
PLAY_COLUMNS = M.PLAY_ORDER + ["page", "userId", "firstName", "lastName", "gender", "level"] + ["song", "artist", "length", "location", "userAgent"]


def make_batch_writer(spark: SparkSession, songs: DataFrame, artists: DataFrame, fact_path: str, users_path: str):
    """The ``foreachBatch`` function of :func:`ingest_plays`."""
    ledger_path = f"{fact_path.rstrip('/')}/_ledger"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = ledger.committed(spark, ledger_path, before=batch_id)
        last = earlier.orderBy(F.col("batch_id").desc()).limit(1).collect() if earlier is not None else []
        # IDs grow with the batches, so the last batch knows the largest.
        stored_max = last[0]["max_id"] if last else 0
        previous_users = spark.read.parquet(last[0]["users_path"]) if last else spark.createDataFrame([], S.USERS.schema)
        plays = M.plays(batch).select(*PLAY_COLUMNS).persist(StorageLevel.DISK_ONLY)
        try:
            fact_dir = ledger.attempt_folder(f"{fact_path}/data", batch_id)
            written = Observation()
            fact = M.songplays_upsert(plays, songs, artists, start=stored_max + 1)
            fact.observe(written, F.max("songplay_id").alias("max_id")).write.mode("errorifexists").parquet(fact_dir)

            users_batch = M.user_plays(plays).select(
                "user_id",
                F.col("firstName").alias("first_name"),
                F.col("lastName").alias("last_name"),
                "gender",
                "level",
                *M.PLAY_ORDER,
            )
            users_dir = ledger.attempt_folder(f"{users_path}/data", batch_id)
            merged = upsert_columns(previous_users, users_batch, "user_id", ["level"], M.PLAY_ORDER)
            merged.write.mode("errorifexists").parquet(users_dir)
        finally:
            plays.unpersist()
        max_id = written.get["max_id"]
        ledger.record(
            spark,
            ledger_path,
            batch_id,
            fact_path=fact_dir,
            users_path=users_dir,
            max_id=int(max_id if max_id is not None else stored_max),
        )

    return write_batch


def ingest_plays(
    spark: SparkSession,
    logs_root: str,
    songs: DataFrame,
    artists: DataFrame,
    fact_path: str,
    users_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    glob: str = "*.json",
):
    """Start the stream; returns the running query (``availableNow`` trigger).

    ``songs`` and ``artists`` are the already-loaded catalog dimensions.
    The query stops by itself once every file present at start is committed.
    """
    stream = (
        spark.readStream.schema(S.PLAY_LOG.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .json(logs_root)
        .withColumn("file_path", F.col("_metadata.file_path"))
    )
    return (
        stream.writeStream.foreachBatch(make_batch_writer(spark, songs, artists, fact_path, users_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingested_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact rows of every committed batch (the newest attempt of each)."""
    rows = ledger.committed(spark, f"{fact_path.rstrip('/')}/_ledger")
    paths = [r["fact_path"] for r in rows.select("fact_path").collect()] if rows is not None else []
    if not paths:
        return spark.createDataFrame([], S.SONGPLAYS.schema)
    # One scan over every batch folder, not one scan per batch.
    return spark.read.parquet(*paths)


def ingested_users(spark: SparkSession, fact_path: str) -> DataFrame:
    """The users table as of the latest batch."""
    rows = ledger.committed(spark, f"{fact_path.rstrip('/')}/_ledger")
    last = rows.orderBy(F.col("batch_id").desc()).limit(1).collect()
    return spark.read.parquet(last[0]["users_path"])
