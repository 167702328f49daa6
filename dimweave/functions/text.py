"""Parsing text fields into typed values.

Raw CSV and JSON fields are read as text and converted here with
``try_``-style expressions, so a bad value becomes NULL instead of failing the
job under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimweave.functions._col import as_col

# An integer ID: surrounding spaces, an optional sign, digits, and an
# optional fractional part that is dropped.
_ID_PATTERN = r"^ *([+-]?[0-9]+)(\.[0-9]+)? *\z"


def id_to_int(c, type_: str = "int") -> Column:
    """Read an ID text as an integer, or NULL.

    Valid text is an optional sign and digits, optionally followed by ``.``
    and digits that are dropped, with surrounding spaces ignored.  The value
    must fit ``type_`` (32-bit by default).
    """
    # One regex pass: text that does not match extracts '', which casts to NULL.
    return F.regexp_extract(as_col(c), _ID_PATTERN, 1).try_cast(type_)


def digits_to_int(c) -> Column:
    """Text made only of digits as a 32-bit integer; anything else is NULL."""
    s = as_col(c)
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("int"))


def to_number(c) -> Column:
    """Text as a double, or NULL when it is not a number.

    A cast alone also reads ``NaN``, ``Infinity`` and the type suffixes of
    program code, as in ``40.5d``; a number ends in a digit or a point.
    """
    s = as_col(c)
    return F.when(s.rlike(r"[0-9.][\x00-\x20]*\z"), s.try_cast("double"))


def parse_date(c, pattern: str) -> Column:
    """Parse text with a Spark datetime pattern; bad or NULL text gives NULL.

    Single-letter fields accept padded and unpadded values, so ``d-M-yyyy``
    reads both ``1-1-2016`` and ``01-01-2016``.
    """
    return F.try_to_date(as_col(c), pattern)


def round_half_away(c, scale: int = 0) -> Column:
    """Round a double to ``decimal(18, scale)``, halves away from zero."""
    return as_col(c).cast(f"decimal(18,{scale})")
