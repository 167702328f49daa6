"""Generated calendar rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` up to, but excluding, ``end`` (column ``d``).

    The row count is the number of days in the range, known before any job
    runs, so the result is safe to broadcast.  ``end <= start`` gives no rows.
    """
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    n = max(days, 0)
    return spark.range(n, numPartitions=1).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("d")
    )


def days_in_range(start: str, end: str) -> int:
    return max((dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days, 0)
