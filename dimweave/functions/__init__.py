"""Column expressions used across the models.

Everything here returns a :class:`pyspark.sql.Column` built from native Spark
expressions, so it stays inside whole-stage code generation.
"""

from dimweave.functions.time import (
    epoch_ms_to_timestamp,
    epoch_ms_to_second,
    epoch_ms_to_date,
    time_parts,
    weekday_monday0,
    weekday_sunday0,
)
from dimweave.functions.text import (
    digits_to_int,
    id_to_int,
    to_number,
    parse_date,
    round_half_away,
)
from dimweave.functions.units import (
    fahrenheit_to_celsius,
    inches_to_cm,
    replace_sentinel,
)
from dimweave.functions.grid import grid_coordinate, with_grid
from dimweave.functions.rows import row_null_count

__all__ = [
    "epoch_ms_to_timestamp",
    "epoch_ms_to_second",
    "epoch_ms_to_date",
    "time_parts",
    "weekday_monday0",
    "weekday_sunday0",
    "digits_to_int",
    "id_to_int",
    "to_number",
    "parse_date",
    "round_half_away",
    "fahrenheit_to_celsius",
    "inches_to_cm",
    "replace_sentinel",
    "grid_coordinate",
    "with_grid",
    "row_null_count",
]
