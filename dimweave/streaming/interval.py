"""Interval-scoped reload of the staging table.

A scheduled run with logical date D loads the log file of D (its path filled
from a template) into the ``load_date = D`` partition of a catalog table.
The slice is written to a new folder and the partition is then pointed at
it, so a rerun of D gives the same slice once, other dates are untouched,
readers never see a half-written slice, and earlier files are not deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave import spec as S
from dimweave.plans.jobs import STAGING_RULES, fill_template
from dimweave.sinks.files import new_version
from dimweave.sources.files import stage_json_auto


def create_slices_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the staging table, partitioned by ``load_date``, unless it exists."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({S.STAGING_EVENTS.ddl()}, load_date date) "
        f"USING parquet PARTITIONED BY (load_date) LOCATION '{location}'"
    )


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {r["col_name"]: r["data_type"] for r in rows}["Location"].rstrip("/")


def load_interval(spark: SparkSession, path_template: str, logical_date: dt.date, table: str) -> DataFrame:
    """Replace the ``load_date = logical_date`` slice of ``table``; return the slice."""
    path = fill_template(path_template, logical_date)
    staged = stage_json_auto(spark, path, S.STAGING_EVENTS, STAGING_RULES)
    day = logical_date.isoformat()
    folder = new_version(f"{_location(spark, table)}/slices/{day}")
    staged.write.mode("errorifexists").parquet(folder)
    exists = spark.sql(f"SHOW PARTITIONS {table} PARTITION (load_date='{day}')").count() > 0
    if exists:
        spark.sql(f"ALTER TABLE {table} PARTITION (load_date='{day}') SET LOCATION '{folder}'")
    else:
        spark.sql(f"ALTER TABLE {table} ADD PARTITION (load_date='{day}') LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return read_slice(spark, table, logical_date)


def read_slice(spark: SparkSession, table: str, logical_date: dt.date) -> DataFrame:
    """One load date's slice, read with partition pruning."""
    df = spark.table(table).where(F.col("load_date") == F.lit(logical_date.isoformat()).cast("date"))
    return df.select("load_date", *S.STAGING_EVENTS.names)
