"""Per-key first/last reductions and dense serial keys.

Spark rows have no arrival order, so every "first seen" or "last seen" rule
takes an explicit ordering.  Reductions are written as aggregates of a struct
whose leading fields are the ordering columns: ``min(struct(order, rest))``
picks the first row and ``max`` the last, remaining columns break ties so the
survivor is repeatable, and the aggregate runs partially on the map side, so
a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _sortable(df: DataFrame, names: Sequence[str]) -> list[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [n for n in names if not isinstance(types.get(n), (MapType, ArrayType))]


def _pick(df: DataFrame, key, order, columns, agg) -> DataFrame:
    key = _names(key)
    order = _names(order)
    if columns is None:
        columns = [c for c in df.columns if c not in key]
    columns = list(columns)
    payload = [c for c in columns if c not in order]
    tiebreak = [c for c in _sortable(df, payload)]
    rest = [c for c in payload if c not in tiebreak]
    fields = (
        [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
        + [F.col(c).alias(f"_t{i}") for i, c in enumerate(tiebreak)]
        + [F.col(c).alias(f"_r{i}") for i, c in enumerate(rest)]
    )
    picked = df.groupBy(*key).agg(agg(F.struct(*fields)).alias("_pick"))
    out = []
    for c in columns:
        if c in order:
            out.append(F.col(f"_pick._o{order.index(c)}").alias(c))
        elif c in tiebreak:
            out.append(F.col(f"_pick._t{tiebreak.index(c)}").alias(c))
        else:
            out.append(F.col(f"_pick._r{rest.index(c)}").alias(c))
    return picked.select(*key, *out)


def first_and_last_per_key(df: DataFrame, key, order, first_columns, last_columns) -> DataFrame:
    """One row per key: ``first_columns`` from its first row and ``last_columns``
    from its last row by ``order``, in a single aggregation (one shuffle).
    """
    key = _names(key)
    order = _names(order)
    first_columns = list(first_columns)
    last_columns = list(last_columns)

    def struct_of(cols):
        payload = [c for c in cols if c not in order]
        ties = _sortable(df, payload)
        rest = [c for c in payload if c not in ties]
        fields = (
            [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
            + [F.col(c).alias(f"_t{i}") for i, c in enumerate(ties)]
            + [F.col(c).alias(f"_r{i}") for i, c in enumerate(rest)]
        )
        names = {c: f"_o{order.index(c)}" for c in cols if c in order}
        names.update({c: f"_t{ties.index(c)}" for c in ties})
        names.update({c: f"_r{rest.index(c)}" for c in rest})
        return F.struct(*fields), names

    first_struct, first_names = struct_of(first_columns)
    last_struct, last_names = struct_of(last_columns)
    picked = df.groupBy(*key).agg(F.min(first_struct).alias("_first"), F.max(last_struct).alias("_last"))
    return picked.select(
        *key,
        *[F.col(f"_first.{first_names[c]}").alias(c) for c in first_columns],
        *[F.col(f"_last.{last_names[c]}").alias(c) for c in last_columns],
    )


def first_per_key(df: DataFrame, key, order, columns=None) -> DataFrame:
    """One row per key: the row that is smallest by ``order``.

    ``columns`` are the non-key columns to keep (all by default).  Ties in
    ``order`` are broken by the kept columns, so the result is repeatable.
    """
    return _pick(df, key, order, columns, F.min)


def last_per_key(df: DataFrame, key, order, columns=None) -> DataFrame:
    """One row per key: the row that is largest by ``order``."""
    return _pick(df, key, order, columns, F.max)


def serial_key(
    df: DataFrame,
    name: str,
    order,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without a one-task sort.

    A global ``row_number()`` would pull every row into one task.  Instead the
    rows are range-partitioned on the ordering (Spark samples the bounds, so
    skewed values still spread), sorted within each partition and tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, local
    position in the low 33).  That tagged result is written once to the
    shared checkpoint folder: range bounds are sampled per evaluation, so
    the partition sizes and the positions must come from the same written
    copy.  Sizes are counted from it, turned into running offsets over a
    table with one row per partition, and broadcast back; that table is
    bounded by the partition count, not by the data.

    Rows equal in ``order`` get consecutive numbers in no particular order.
    """
    from dimweave.workspace import materialize

    spark = df.sparkSession
    order = _names(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    tagged = materialize(
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_mid", F.monotonically_increasing_id()),
        "serial-key",
    )
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND((1 << 33) - 1)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("bigint")
    )
    return numbered.drop("_mid", "_part", "_pos", "_off")


def surrogate_key(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Distinct 64-bit IDs (from ``start``, with gaps), fixed by one write.

    ``monotonically_increasing_id`` needs no shuffle, but its values depend
    on how rows fall into partitions, so the numbered rows are written once
    to the shared checkpoint folder and read back: every later use, and any
    recomputation after a lost executor, sees the same IDs.
    """
    from dimweave.workspace import materialize

    return materialize(df.withColumn(name, F.monotonically_increasing_id() + F.lit(start)), "surrogate-key")


def position_in_group(group, order) -> Column:
    """1-based position of a row within its group, in ``order``."""
    w = Window.partitionBy(*_names(group)).orderBy(*order)
    return F.row_number().over(w)
