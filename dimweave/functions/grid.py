"""Three-decimal grid coordinates.

Points are joined by the cell their coordinates round to.  The rounding must
be exact on the binary value of the double: 40.0025 is stored just below
40.0025 and rounds down to ``40.002``, 0.0625 is an exact tie and rounds to
even (``0.062``), and 0.0005 is stored just above the tie and rounds up to
``0.001``.  ``format_number`` and ``format_string`` round the shortest
decimal rendering instead and disagree on such values.

The expression is flat native arithmetic, so it stays in generated code and
stays small when the optimizer copies it into a pushed-down filter:

* ``|x|`` is split into its whole part and its fraction ``r``, both exact, and
  only the fraction is rounded.
* ``y = r * 10**decimals`` is rounded once; ``y`` differs from the exact
  product by at most half an ulp, so unless ``y`` lies within an ulp of a
  half (``f + 0.5``) the rounding of ``y`` is the rounding of the product.
* Near a half, the exact sign of ``r * 10**decimals - (f + 0.5)`` decides.
  With a Veltkamp split ``r = hi + lo`` (``hi`` has 26 significant bits),
  ``hi * scale`` and ``lo * scale`` are exact, ``hi * scale - (f + 0.5)`` is
  exact (the operands are within a factor of two), and the sign of a rounded
  sum of two doubles is the sign of their exact sum.  A true tie goes to even.
* The integer result is written with exactly ``decimals`` digits; a negative
  input keeps its sign even when it rounds to zero (``-0.000``).
* From 2**63 on, a double has no fraction and only its digits are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimweave.functions._col import as_col
from dimweave.functions.text import to_number

_SPLITTER = 134217729.0  # 2**27 + 1, Veltkamp's constant for doubles
_TWO_ULPS = 2.0 ** -51  # relative width of the band around a half that is checked exactly


def grid_coordinate(c, decimals: int = 3) -> Column:
    """Round numeric text or a double to a fixed-decimal string; NULL stays NULL."""
    scale = float(10 ** decimals)
    unit = 10 ** decimals
    x = as_col(c).try_cast("double")
    a = F.abs(x)
    whole = F.floor(a)
    m = a - whole.cast("double")
    y = m * scale
    f = F.floor(y)
    d = y - f
    near_half = F.abs(d - 0.5) <= y * _TWO_ULPS
    split = m * _SPLITTER
    hi = split - (split - m)
    lo = m - hi
    exact_side = (hi * scale - (f + 0.5)) + lo * scale
    up = (
        F.when(~near_half, d > 0.5)
        .when(exact_side > 0, True)
        .when(exact_side < 0, False)
        .otherwise((f if decimals else whole) % 2 != 0)
    )
    k = f + F.when(up, 1).otherwise(0)
    negative = (x < 0) | ((x == 0) & x.cast("string").startswith("-"))
    body = F.concat(
        F.when(negative, F.lit("-")).otherwise(F.lit("")),
        (whole + F.when(k == unit, 1).otherwise(0)).cast("string"),
        F.lit("." if decimals else ""),
        F.lpad((k % unit).cast("string"), decimals, "0") if decimals else F.lit(""),
    )
    fallback = F.regexp_replace(F.format_number(x, decimals), ",", "")
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(a < 2.0**63, body)
        .otherwise(fallback)
    )


def with_grid(df: DataFrame, columns: dict, decimals: int = 3) -> DataFrame:
    """Add one grid-coordinate column per ``{new_name: source}`` entry.

    Text sources are parsed to doubles in a projection of their own first:
    the rounding refers to its input many times, and a text input would
    otherwise be parsed at every reference.
    """
    parsed = {n: f"__grid_{n}" for n in columns}
    out = df.withColumns(
        {parsed[n]: to_number(src) for n, src in columns.items()}
    )
    out = out.withColumns({n: grid_coordinate(parsed[n], decimals) for n in columns})
    return out.drop(*parsed.values())


def has_coordinate(c) -> Column:
    """True where a text or double source yields a grid coordinate (not NULL or NaN)."""
    return to_number(c).isNotNull()
