"""File sources and sinks: round trips and edge cases on small made-up files."""

import json
import os

from pyspark.sql import functions as F

from dimweave import spec as S
from dimweave.sinks.files import land_parquet, write_csv_quoted


def test_land_parquet_writes_exact_part_count(spark, tmp_path):
    df = spark.range(1000).select(F.col("id").cast("string").alias("v"))
    out = str(tmp_path / "landed")
    land_parquet(df, out, parts=10)
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 10
    assert spark.read.parquet(out).count() == 1000


def _write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_weather_headers_must_not_collide(spark):
    import pytest

    from dimweave.plans.city import normalize_headers

    df = spark.createDataFrame([("1", "2")], "snow_fall string, snowfall string")
    with pytest.raises(ValueError, match="snowfall"):
        normalize_headers(df)


def test_templated_staging_and_column_description(spark, tmp_path):
    import datetime as dt

    from dimweave.plans.jobs import stage_templated
    from dimweave.sinks import tables as T

    # Made-up log file for one day.
    _write_lines(str(tmp_path / "log" / "2019" / "03" / "2019-03-15-events.json"), [json.dumps({"ts": 5, "userId": "3"})])
    T.reset_namespace(spark, "staging_ns", str(tmp_path / "wh"))
    T.reset_tables(spark, "staging_ns", [S.STAGING_EVENTS])
    template = str(tmp_path / "log" / "{year}" / "{month}" / "{date}-events.json")
    stage_templated(spark, "staging_ns.staging_events", template, dt.date(2019, 3, 15), S.STAGING_EVENTS)
    rows = spark.table("staging_ns.staging_events").select("ts", "userid").collect()
    assert [tuple(r) for r in rows] == [(5, 3)]
    desc = {r["column_name"]: r["is_nullable"] for r in T.describe_columns(spark, "staging_ns.staging_events", S.STAGING_EVENTS).collect()}
    assert desc["ts"] == "YES" and len(desc) == len(S.STAGING_EVENTS.columns)
    T.reset_tables(spark, "staging_ns", [S.WEATHER])
    desc = {r["column_name"]: r["is_nullable"] for r in T.describe_columns(spark, "staging_ns.weather", S.WEATHER).collect()}
    assert desc["max_temp"] == "NO" and desc["date_id"] == "YES"
