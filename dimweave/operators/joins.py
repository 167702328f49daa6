"""Lookups that never change the row count of the looked-up side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.operators.ordering import _names, first_per_key


def lookup_first(
    left: DataFrame,
    dim: DataFrame,
    left_on,
    right_on,
    order,
    columns,
    salt: int = 1,
    small: bool = False,
) -> DataFrame:
    """Attach ``columns`` of at most one ``dim`` row per ``left`` row.

    ``dim`` is first reduced to one row per key (smallest by ``order``), then
    left-joined, so a row with several candidates does not fan out and a row
    with none gets NULLs.  NULL keys never match.  The join strategy is left
    to Spark: a small reduced side is broadcast by adaptive execution on its
    measured size, a large one is sort-merge joined with skew splitting.
    ``salt`` > 1 spreads every key over that many tasks explicitly, for a
    large lookup whose hottest key carries a big share of the left rows.
    ``small`` says that ``dim`` has few keys however many left rows there are,
    such as a list of codes: it is sent to every task, so that ``left`` is not
    shuffled and its commonest key does not land in one task.
    """
    left_on = _names(left_on)
    right_on = _names(right_on)
    columns = _names(columns)
    keys = [f"_k{i}" for i in range(len(right_on))]
    renamed = dim.select(
        *[F.col(c).alias(k) for c, k in zip(right_on, keys)],
        *[F.col(c) for c in dict.fromkeys(list(columns) + _names(order)) if c not in right_on],
    )
    for c in right_on:
        if c in columns:
            renamed = renamed.withColumn(c, F.col(keys[right_on.index(c)]))
    reduced = first_per_key(renamed, keys, _names(order), columns)
    if small:
        reduced = F.broadcast(reduced)
    if salt > 1:
        # A hot key is spread over ``salt`` tasks: each looked-up row is
        # copied once per salt value and each left row picks one copy by a
        # hash of its own values, so a retried task salts identically.
        reduced = reduced.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        left = left.withColumn("_lsalt", F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salt)))
        cond = [left[lc] == reduced[k] for lc, k in zip(left_on, keys)] + [left["_lsalt"] == reduced["_salt"]]
        return left.join(reduced, cond, "left").drop(*keys, "_salt", "_lsalt")
    cond = [left[lc] == reduced[k] for lc, k in zip(left_on, keys)]
    return left.join(reduced, cond, "left").drop(*keys)
