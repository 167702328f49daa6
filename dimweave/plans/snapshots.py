"""Nightly snapshots: the stored table is replaced as a whole, and what changed is reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimweave.operators.merge import compare_versions
from dimweave.sinks import tables as T


def refresh_snapshot(spark: SparkSession, table: str, changes: str, snapshot: DataFrame, key: str, value: str) -> DataFrame:
    """Replace ``table`` by ``snapshot`` and store how each ``key`` changed in the table ``changes``.

    Changes are judged by ``value`` (:func:`dimweave.operators.merge.compare_versions`)
    and stored before the table is switched to the complete new version. A refresh
    that stops in between can be repeated; one that is repeated after it ended
    reports only unchanged keys. Returns the changes.
    """
    T.replace_table(spark, changes, compare_versions(spark.table(table), snapshot, key, value))
    T.replace_table(spark, table, snapshot)
    return spark.table(changes)
