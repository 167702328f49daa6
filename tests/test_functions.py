"""Column functions: edge cases and a property check of the grid rounding."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dimweave.functions import (
    digits_to_int,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    fahrenheit_to_celsius,
    grid_coordinate,
    id_to_int,
    inches_to_cm,
    parse_date,
    replace_sentinel,
    time_parts,
    to_number,
)


def one(spark, expr, value, type_):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_grid_edge_cases(spark):
    cases = {
        "40.0025": "40.002",
        "0.0625": "0.062",
        "0.0005": "0.001",
        "-0.0001": "-0.000",
        "-0.0005": "-0.001",
        "40.7128": "40.713",
        "-73.98765": "-73.988",
        "0.0015": "0.002",
        "2.0005": "2.001",
        "abc": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["g"] for r in df.select("v", grid_coordinate("v").alias("g")).collect()}
    assert got == cases


def test_grid_matches_exact_formatting(spark):
    rng = random.Random(7)
    values = []
    for _ in range(3000):
        whole = rng.randint(-180, 180)
        frac = rng.randint(0, 99999)
        values.append(f"{whole}.{frac:05d}"[:-1] + rng.choice("05"))
    values += [f"{rng.uniform(-200, 200):.9f}" for _ in range(3000)]
    values += [repr(rng.uniform(-1, 1) * 10 ** rng.randint(3, 18)) for _ in range(1000)]
    values += ["0.9996", "-9.9995", "1234567890123.0625", "4503599627370495.5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["g"] for r in df.select("v", grid_coordinate("v").alias("g")).collect()}
    for v in values:
        assert got[v] == "%.3f" % float(v), v


def test_grid_survives_filter_pushdown(spark):
    from dimweave.functions import with_grid

    df = spark.createDataFrame([("40.0025", "1.0"), (None, None)], "a string, b string")
    out = with_grid(df, {"lat": "a", "long": "b"}).where(F.col("lat").isNotNull())
    assert [r["lat"] for r in out.collect()] == ["40.002"]


def test_time_conversions(spark):
    ms = 1541293323796
    assert one(spark, epoch_ms_to_timestamp, ms, "bigint") == dt.datetime(2018, 11, 4, 1, 2, 3, 796000)
    assert one(spark, epoch_ms_to_second, ms, "bigint") == dt.datetime(2018, 11, 4, 1, 2, 3)


def test_time_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 5), dt.datetime(2018, 11, 4, 1))], "a timestamp_ntz, b timestamp_ntz")
    a = df.select(*[c.alias(n) for n, c in time_parts("a").items()]).first()
    assert (a["week"], a["year"], a["hour"]) == (1, 2018, 5)
    mon = df.select(time_parts("b")["weekday"].alias("w")).first()["w"]
    sun = df.select(time_parts("b", "sunday")["weekday"].alias("w")).first()["w"]
    assert (mon, sun) == (6, 0)


@pytest.mark.parametrize(
    "text,expected",
    [(" 12 ", 12), ("12.7", 12), ("", None), ("x", None), ("3000000000", None), ("-5", -5), ("+7", 7), ("1.", None), (None, None), ("12a", None),
     ("12\n", None), ("\n12", None)],
)
def test_id_to_int(spark, text, expected):
    assert one(spark, id_to_int, text, "string") == expected


@pytest.mark.parametrize(
    "text,expected",
    [("40.5", 40.5), (" -3 ", -3.0), ("1.5E3", 1500.0), ("7.", 7.0), (".5", 0.5), ("40.5d", None), ("1f", None), ("NaN", None),
     ("Infinity", None), ("", None), ("x1", None), (None, None)],
)
def test_to_number(spark, text, expected):
    assert one(spark, to_number, text, "string") == expected


def test_digits_must_be_all_of_the_text(spark):
    for text, expected in [("12", 12), ("12\n", None), ("+1", None), ("99999999999", None)]:
        assert one(spark, digits_to_int, text, "string") == expected


def test_weather_units(spark):
    for f_, c in [("32", 0), ("100", 37), ("50", 10), ("31", 0), ("0", -17)]:
        assert one(spark, fahrenheit_to_celsius, f_, "string") == c
    for i, cm in [("1", 2.54), ("6", 15.24), ("42", 106.68), ("0.75", 1.91)]:
        assert one(spark, inches_to_cm, i, "string") == cm
    assert one(spark, lambda c: inches_to_cm(replace_sentinel(c)), "T", "string") == 0.0
    assert one(spark, fahrenheit_to_celsius, None, "string") is None


def test_parse_date(spark):
    assert one(spark, lambda c: parse_date(c, "d-M-yyyy"), "1-1-2016", "string") == dt.date(2016, 1, 1)
    assert one(spark, lambda c: parse_date(c, "d-M-yyyy"), "31-2-2016", "string") is None
    assert one(spark, lambda c: parse_date(c, "M/d/yyyy"), "01/05/1016", "string") == dt.date(1016, 1, 5)
