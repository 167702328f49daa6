"""Epoch-millisecond conversions and calendar parts.

Event times arrive as epoch milliseconds in UTC.  They are converted with
``timestampadd`` against a ``TIMESTAMP_NTZ`` epoch, so the result is a
wall-clock UTC timestamp that does not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimweave.functions._col import as_col



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", as_col(c), _epoch())


def epoch_ms_to_second(c) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` truncated to the second.

    Integer division happens before the conversion, as a warehouse that
    multiplies ``ts / 1000`` by a one-second interval would do with integers.
    """
    ms = as_col(c)
    return epoch_ms_to_timestamp(ms - ms % 1000)


def epoch_ms_to_date(c) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_ms_to_timestamp(c))


def weekday_monday0(ts) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(as_col(ts))


def weekday_sunday0(ts) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return F.dayofweek(as_col(ts)) - 1


def time_parts(ts, week_start: str = "monday") -> dict:
    """Calendar parts of a timestamp as a name -> Column mapping.

    ``week`` is the ISO week number and ``year`` the calendar year, so
    2018-12-31 is week 1 of year 2018.  ``week_start`` picks which day is
    weekday 0: ``"monday"`` or ``"sunday"``.
    """
    t = as_col(ts)
    if week_start == "monday":
        weekday = weekday_monday0(t)
    elif week_start == "sunday":
        weekday = weekday_sunday0(t)
    else:
        raise ValueError(f"week_start must be 'monday' or 'sunday', not {week_start!r}")
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": weekday,
    }
