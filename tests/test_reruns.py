"""Loads that run again, late rows and failures must not corrupt stored data."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from dimweave.plans import jobs
from dimweave.sinks import tables
from dimweave.sinks.files import write_csv_quoted, write_partitioned
from dimweave.spec import spec
from dimweave.streaming import hourly, ledger
from tests.conftest import data_dir


def play(ts, **values):
    """A made-up log line."""
    row = {"page": "NextSong", "userId": "7", "level": "free", "sessionId": 1, "itemInSession": 0, "ts": ts,
           "song": "A", "artist": "B", "length": 200.4, "status": 200, "auth": "Logged In", "method": "PUT"}
    return json.dumps(row | values)


def test_second_append_continues_play_ids(spark, tmp_path):
    song = {"num_songs": 1, "artist_id": "AR", "artist_name": "B", "artist_location": "", "song_id": "SO", "title": "A", "duration": 200.1, "year": 0}
    for folder, lines in (("songs", [json.dumps(song)]), ("logs", [play(1_000 * i, itemInSession=i) for i in range(3)])):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part.json").write_text("\n".join(lines))
    jobs.reset_append(spark, "append_twice", str(tmp_path / "warehouse"))
    for _ in range(2):
        jobs.run_append(spark, str(tmp_path / "songs"), str(tmp_path / "logs"), "append_twice")
    ids = [r.songplay_id for r in spark.table("append_twice.songplays").collect()]
    assert len(ids) == len(set(ids)) == 6 and min(ids) > 0


def test_damaged_ledger_raises(spark, tmp_path):
    path = str(tmp_path / "ledger")
    assert ledger.committed(spark, path) is None
    ledger.record(spark, path, 0, path="x")
    assert ledger.committed(spark, path).count() == 1
    for part in (tmp_path / "ledger").glob("*.parquet"):
        part.write_bytes(b"damaged on purpose")
    with pytest.raises(Exception):
        ledger.committed(spark, path).count()


def test_very_late_plays_are_counted(spark, tmp_path):
    day = 86_400_000
    (tmp_path / "logs").mkdir()
    for name, ts in (("1", 20 * day), ("2", 30 * day), ("3", 20 * day + 5)):
        (tmp_path / "logs" / f"{name}.json").write_text(play(ts))
    counts = str(tmp_path / "counts")
    hourly.count_plays_hourly(spark, str(tmp_path / "logs"), counts, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(r.plays for r in hourly.latest_counts(spark, counts).collect()) == [1, 2]


def test_truncating_insert_goes_by_position(spark, tmp_path):
    tables.reset_namespace(spark, "by_position", str(tmp_path))
    tables.reset_tables(spark, "by_position", (spec("t", "a int, b string"),))
    tables.truncate_insert(spark, "by_position.t", spark.sql("SELECT 1 AS b, 'x' AS other"))
    assert [tuple(r) for r in spark.table("by_position.t").collect()] == [(1, "x")]


def test_large_partition_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    rows = spark.range(0, 100_000, 1, 8).selectExpr("id", "uuid() AS text", "2019 AS year")
    write_partitioned(rows, str(tmp_path / "out"), "year")
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "out" / "year=2019").glob("*.parquet"))) > 3


def test_failed_city_checks_leave_the_old_tables(spark, tmp_path):
    names = ("crime_complaints", "rental_listings", "weather_daily")
    raw = {n: spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet") for n in names}
    for name, rows in raw.items():
        write_csv_quoted(rows, str(tmp_path / name))
    # A made-up complaint without a report date.
    undated = raw["crime_complaints"].limit(1).withColumn("RPT_DT", F.lit("unknown"))
    write_csv_quoted(raw["crime_complaints"].union(undated), str(tmp_path / "undated"))
    rest = [str(tmp_path / n) for n in names[1:]] + [str(tmp_path / "model"), "city_switch"]
    jobs.run_city(spark, str(tmp_path / names[0]), *rest)
    before = spark.table("city_switch.crime").count()
    assert before == raw["crime_complaints"].count()
    with pytest.raises(ValueError, match="rpt_date_id"):
        jobs.run_city(spark, str(tmp_path / "undated"), *rest, strict=True)
    assert spark.table("city_switch.crime").count() == before
    jobs.run_city(spark, str(tmp_path / "undated"), *rest)
    assert spark.table("city_switch.crime").count() == before + 1
