"""Row-wise helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_null_count(columns) -> Column:
    """Number of NULL fields among ``columns`` in each row."""
    terms = [F.col(c).isNull().cast("int") for c in columns]
    if not terms:
        return F.lit(0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
