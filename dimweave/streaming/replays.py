"""Setting replayed log lines aside while the log arrives.

A line that comes again is the same line in every column but its file, so it also has
the same time. Lines already passed on are therefore looked up by their day: a
micro-batch reads the stored lines of the days it holds, however long ago they
arrived, and nothing else. Only hashes of lines are shuffled to find those that come
more than once; the lines behind them are then compared in full, and all others are
stored as they are. Those stored lines are the only state. They lie in files
named in an append-only ledger (:mod:`dimweave.streaming.ledger`), and each batch
depends on earlier batches alone, so a stop at any point changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimweave.streaming import ledger
from dimweave.workspace import materialize

_DAY_MS = 86_400_000
#: Kinds of stored rows: lines passed on, lines set aside, and lines once passed on that an earlier file turned out to hold.
_LINE, _REPLAY, _MOVED = "line", "replay", "moved"


def _entries(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """All rows that committed batches stored (batches before ``before``), or None."""
    rows = ledger.committed(spark, f"{root}/_ledger", before)
    folders = [row["folder"] for row in rows.select("folder").collect()] if rows is not None else []
    return spark.read.option("basePath", f"{root}/data").parquet(*folders).drop("attempt") if folders else None


def _current(entries: DataFrame, columns: list[str]) -> DataFrame:
    """The lines passed on, each with the first of its files."""
    lines, moved = (entries.where(F.col("kind") == kind).withColumn("_hash", F.xxhash64(*columns)) for kind in (_LINE, _MOVED))
    # Files mostly arrive in order; then there is no such row, and a join would shuffle all lines for nothing.
    if moved.isEmpty():
        return lines.drop("_hash")
    hashes = materialize(moved.select("_hash").distinct(), "moved-lines")
    moved = moved.select(*(F.col(c).alias(f"_{c}") for c in columns))
    same = lines.join(hashes, "_hash", "left_semi")
    same = same.join(moved, [same[c].eqNullSafe(moved[f"_{c}"]) for c in columns], "left_anti")
    return lines.join(hashes, "_hash", "left_anti").unionByName(same).drop("_hash")


def make_replay_writer(spark: SparkSession, root: str, time_column: str = "ts", path_column: str = "file_path"):
    """The ``foreachBatch`` function of :func:`filter_replays`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        columns = batch.columns
        line = [c for c in columns if c != path_column]
        arrived = batch.withColumn("day", F.coalesce(F.floor(F.col(time_column) / _DAY_MS), F.lit(-1)).cast("int"))
        days = [row["day"] for row in arrived.select("day").distinct().collect()]
        if not days:
            return
        rows = arrived.select(*columns, "day", F.lit(1).alias("_copies"), F.lit(False).alias("_stored"))
        stored = _entries(spark, root, before=batch_id)
        if stored is not None:
            known = _current(stored.where(F.col("day").isin(days)), columns)
            rows = rows.unionByName(known.select(*columns, "day", F.lit(0).alias("_copies"), F.lit(True).alias("_stored")))
        rows = rows.withColumn("_hash", F.xxhash64(*line))
        often = materialize(rows.groupBy("_hash").count().where("count > 1").select("_hash"), "repeated-lines")
        once = rows.where(~F.col("_stored")).join(often, "_hash", "left_anti")
        rows = rows.join(often, "_hash", "left_semi")
        # One row per line and file before lines are brought together, so a line that repeats without end stays small.
        files = rows.groupBy(*columns, "day").agg(F.sum("_copies").alias("_copies"), F.max("_stored").alias("_stored"))
        first = F.row_number().over(Window.partitionBy(*line, "day").orderBy(path_column)) == 1
        files = files.withColumn("_first", first)
        entry = lambda kind, copies, where: F.when(where, F.struct(F.lit(kind).alias("kind"), copies.cast("long").alias("copies")))
        fresh = F.col("_first") & ~F.col("_stored")
        again = F.col("_copies") - fresh.cast("int")
        entries = F.array(
            entry(_LINE, F.lit(1), fresh),
            entry(_REPLAY, again, again > 0),
            entry(_MOVED, F.lit(1), ~F.col("_first") & F.col("_stored")),
        )
        found = files.select(*columns, "day", F.explode(F.array_compact(entries)).alias("_entry"))
        folder = f"{root}/data/attempt={ledger.attempt_folder('', batch_id).strip('/').replace('/', '-')}"
        passed = once.select(*columns, "day", F.lit(_LINE).alias("kind"), F.lit(1).cast("long").alias("copies"))
        found.select(*columns, "day", "_entry.*").unionByName(passed).write.mode("errorifexists").partitionBy("kind", "day").parquet(folder)
        ledger.record(spark, f"{root}/_ledger", batch_id, folder=folder)

    return write_batch


def filter_replays(lines: DataFrame, root: str, checkpoint: str, time_column: str = "ts", path_column: str = "file_path"):
    """Start passing each line of a file stream on once; returns the running query (``availableNow`` trigger).

    ``time_column`` holds epoch milliseconds, ``path_column`` the file a line came in.
    Lines are equal if all other columns are, NULLs included. Results lie under
    ``root``: :func:`first_lines` and :func:`replayed_lines` read them. Progress lies in
    ``checkpoint``; a restarted query continues there.
    """
    root = root.rstrip("/")
    return (
        lines.writeStream.foreachBatch(make_replay_writer(lines.sparkSession, root, time_column, path_column))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def first_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct line once, with the smallest path of the files it came in."""
    entries = _entries(spark, root.rstrip("/"))
    columns = [c for c in entries.columns if c not in ("kind", "day", "copies")]
    return _current(entries, columns).select(*columns)


def replayed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines set aside: one row per line and file, with the number of ``copies`` that came in it."""
    entries = _entries(spark, root.rstrip("/"))
    columns = [c for c in entries.columns if c not in ("kind", "day", "copies")]
    return entries.where(F.col("kind") != _LINE).groupBy(*columns).agg(F.sum("copies").alias("copies"))
