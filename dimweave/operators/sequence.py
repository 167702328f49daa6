"""Counting value changes along an ordered sequence per key.

A per-key ``lag`` window would put every row of a key into one task, and one
user may hold a large share of all rows.  The sequence is therefore cut into
chunks by a column that is monotone in the ordering (for events, the hour of
the timestamp).  Changes inside a chunk come from a window over
``(key, chunk)``; changes across a chunk boundary compare one chunk's last
value with the next chunk's first, over a table with one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimweave.operators.ordering import _names


def sequence_summary(
    df: DataFrame,
    key,
    order,
    value: str,
    chunk: Column,
    extra: dict | None = None,
) -> DataFrame:
    """Per key: the first and last ``value`` in ``order`` and the number of changes.

    ``changes`` counts adjacent rows (in ``order``) whose ``value`` differs,
    comparing NULLs with ``<=>``.  ``chunk`` must be non-decreasing along
    ``order`` within a key.  ``extra`` maps an output name to a pair of
    (per-chunk aggregate, function combining the per-chunk column), for
    further per-key results computed in the same pass, e.g.
    ``{"first_paid": (F.min(paid_ts), F.min)}``.
    """
    key = _names(key)
    order = _names(order)
    extra = extra or {}
    rows = df.select(*key, *order, F.col(value).alias("_v"), chunk.alias("_chunk"), *[
        c for c in df.columns if c not in key + order + [value]
    ])
    inner = Window.partitionBy(*key, "_chunk").orderBy(*order)
    with_prev = rows.withColumn("_prev", F.lag("_v").over(inner)).withColumn(
        "_rn", F.row_number().over(inner)
    )
    ordered = F.struct(*[F.col(c) for c in order], F.col("_v"))
    per_chunk = with_prev.groupBy(*key, "_chunk").agg(
        F.sum(F.when((F.col("_rn") > 1) & ~F.col("_v").eqNullSafe(F.col("_prev")), 1).otherwise(0)).alias("_inner"),
        F.min(ordered).alias("_first"),
        F.max(ordered).alias("_last"),
        *[agg.alias(f"_x_{name}") for name, (agg, _) in extra.items()],
    )
    across = Window.partitionBy(*key).orderBy("_chunk")
    chained = per_chunk.withColumn("_prev_last", F.lag("_last").over(across))
    boundary = F.when(
        F.col("_prev_last").isNotNull() & ~F.col("_prev_last._v").eqNullSafe(F.col("_first._v")), 1
    ).otherwise(0)
    return chained.groupBy(*key).agg(
        F.min("_first")["_v"].alias("first"),
        F.max("_last")["_v"].alias("last"),
        (F.sum("_inner") + F.sum(boundary)).cast("bigint").alias("changes"),
        *[combine(f"_x_{name}").alias(name) for name, (_, combine) in extra.items()],
    )


def count_changes(
    df: DataFrame, key, order, value: str, chunk: Column, name: str = "changes"
) -> DataFrame:
    """Per key, the number of adjacent rows (in ``order``) whose ``value`` differs."""
    summary = sequence_summary(df, key, order, value, chunk)
    return summary.select(*_names(key), F.col("changes").alias(name))
