"""Profiles of raw inputs: shape, duplicate rows and NULLs.

Each profile is one aggregate pass per table and returns a small report
DataFrame; reports of several tables are combined with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimweave.functions import row_null_count


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows, columns`` per table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
            )
            for name, df in tables.items()
        ]
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: the number of rows in groups of identical rows (NULL if none)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.where(F.col("_n") > 1).agg(F.sum("_n").alias("duplicate_rows"))


def profile_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, duplicate_rows`` per table; three copies of a row count 3."""
    return _union(
        [duplicate_rows(df).select(F.lit(n).alias("table_name"), "duplicate_rows") for n, df in tables.items()]
    )


def null_counts(df: DataFrame) -> DataFrame:
    """``column_name, nulls`` for every column, from a single aggregate pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("nulls")) for i, c in enumerate(df.columns)]
    )
    return counts.select(F.inline(pairs))


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, nulls`` for columns that have NULLs."""
    return _union(
        [null_counts(df).select(F.lit(n).alias("table_name"), "column_name", "nulls") for n, df in tables.items()]
    ).where(F.col("nulls") > 0)


def null_histogram(df: DataFrame) -> DataFrame:
    """``null_fields, rows``: how many rows have each number of NULL fields."""
    return df.groupBy(row_null_count(df.columns).alias("null_fields")).agg(F.count(F.lit(1)).alias("rows"))


def profile_null_histogram(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [null_histogram(df).select(F.lit(n).alias("table_name"), "null_fields", "rows") for n, df in tables.items()]
    )


def sparsest_rows(df: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the most NULL fields, ties by the columns in order (NULLs first)."""
    cols = df.columns
    scored = df.withColumn("null_fields", row_null_count(cols))
    order = [F.col("null_fields").desc()] + [F.col(c).asc_nulls_first() for c in cols]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols, "null_fields")
