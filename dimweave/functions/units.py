"""Unit conversions for weather readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimweave.functions._col import as_col


def fahrenheit_to_celsius(c) -> Column:
    """(x - 32) / 1.8 truncated toward zero, as an int; NULL stays NULL."""
    x = as_col(c).try_cast("double")
    return ((x - 32) / 1.8).cast("int")


def inches_to_cm(c) -> Column:
    """x / 0.3937 rounded to two decimals; NULL stays NULL.

    Dividing by 0.3937, not multiplying by 2.54, is the published rule:
    0.75 gives 1.91.
    """
    x = as_col(c).try_cast("double")
    return F.round(x / 0.3937, 2)


def replace_sentinel(c, token: str = "T", value: str = "0") -> Column:
    """Replace a marker text (a trace ``T`` by default) with another text."""
    s = as_col(c)
    return F.when(s == token, F.lit(value)).otherwise(s)
