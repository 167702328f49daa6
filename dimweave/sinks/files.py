"""File sinks.

Writers never remove data: a target folder must not exist yet.  A dataset
that is "replaced" on every run is written to a new version folder under its
root (:func:`new_version`), and readers take the newest one
(:func:`latest_version`); older versions stay until the owner removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_version(root: str) -> str:
    """A fresh version folder under ``root``, named so that newer sorts last."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str) -> str:
    """The newest version folder under ``root`` (listed through Hadoop's file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    versions = sorted(n for n in names if n.startswith("v-"))
    if not versions:
        raise FileNotFoundError(f"no version under {root}")
    return f"{root.rstrip('/')}/{versions[-1]}"


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet dataset to a new folder."""
    df.write.mode("errorifexists").parquet(path)


def write_partitioned(df: DataFrame, path: str, by) -> None:
    """Write a Parquet dataset partitioned into directories by ``by``.

    Rows are first clustered by the partition columns, so each directory gets
    few files; a partition larger than the session's target size is split.
    """
    by = [by] if isinstance(by, str) else list(by)
    df.hint("rebalance", *by).write.mode("errorifexists").partitionBy(*by).parquet(path)


def land_parquet(df: DataFrame, path: str, parts: int) -> None:
    """Write a Parquet dataset of exactly ``parts`` files of similar size."""
    df.repartition(parts).write.mode("errorifexists").parquet(path)


def write_csv_quoted(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write CSV with a header and every field quoted.

    Commas, quotes and line breaks survive a round trip through
    :func:`dimweave.sources.files.scan_csv_folder`.  ``single_file`` merges
    the output into one part file, as a consumer expecting one file needs;
    large outputs should leave it off.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_fact_by_month(fact: DataFrame, path: str, time_column: str = "start_time") -> None:
    """Write a fact dataset partitioned by the year and month of ``time_column``.

    Readers filtering on year and month read only those folders.
    """
    from pyspark.sql import functions as F

    dated = fact.withColumn("year", F.year(time_column)).withColumn("month", F.month(time_column))
    write_partitioned(dated, path, ["year", "month"])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table, matching columns by name.

    Columns the rows lack take the table's defaults; writes run in parallel,
    one connection per partition, so callers size partitions for the database.
    """
    df.write.jdbc(url, table, mode="append", properties=properties or {})
