"""A city model that grows by deliveries."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from dimweave import spec as S
from dimweave.plans import deliveries
from dimweave.plans.deliveries import CityStore
from tests.conftest import rows_of


def crimes(spark, *rows):
    """Made-up complaints: number, offence code and text, jurisdiction, and place."""
    names = ["CMPLNT_NUM", "KY_CD", "OFNS_DESC", "JURISDICTION_CODE", "JURIS_DESC", "Latitude", "Longitude"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    df = df.withColumn("PD_CD", F.lit("5"))
    return df.select(*(F.col(f) if f in df.columns else F.lit(None).cast("string").alias(f) for f in S.CRIME_RAW_FIELDS))


def listings(spark, *rows):
    names = ["id", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "latitude", "longitude"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    return df.select(*(F.col(f) if f in names else F.lit(None).cast("string").alias(f) for f in S.LISTING_RAW_FIELDS))


FIRST = [("1", "10", "THEFT", "0", "POLICE", "40.5", "-73.5"), ("2", "20", None, "1", "TRANSIT", None, None)]
SECOND = [
    ("3", "10", "THEFT", "0", "POLICE", "40.5", "-73.5"),
    ("4", "20", None, "2", "HARBOUR", "40.7", "-73.7"),
    ("4", "20", None, "2", "HARBOUR", "40.7", "-73.7"),
    ("5", "30", "FRAUD", "1", "TRANSIT", "40.6", "-73.6"),
]


@pytest.fixture
def store(spark, tmp_path):
    namespace = f"city_{uuid.uuid4().hex[:8]}"
    return lambda: CityStore(spark, namespace, f"{tmp_path}/store")


def counts(df):
    return {row.table_name: (row.rows_before, row.rows_after) for row in df.collect()}


def test_stored_rows_stay_and_new_ones_refer_to_them(spark, store):
    city = store()
    city.load("a", crimes(spark, *FIRST), listings(spark, ("7", "70", "Ann", "G", "N", "40.6", "-73.6")))
    before = {name: rows_of(city.table(name)) for name in ("date", "host", "location", "jurisdiction", "crime_type", "crime")}
    grown = counts(city.load("b", crimes(spark, *SECOND)))
    assert grown == {
        "date": (2921, 2921), "host": (1, 1), "location": (2, 3), "weather": (0, 0), "listing": (1, 1),
        "jurisdiction": (2, 3), "crime_type": (2, 3), "crime": (2, 6),
    }
    for name, rows in before.items():
        now = rows_of(city.table(name))
        assert all(row in now for row in rows), name
    for name, key in (("location", "location_id"), ("crime_type", "ctype_id")):
        table = city.table(name)
        assert table.select(key).distinct().count() == table.count()
    placed = city.table("crime").join(city.table("location"), "location_id").join(city.table("crime_type"), "ctype_id")
    found = {(r.crime_id, r.lat, r.neighbourhood, r.ky_cd) for r in placed.collect()}
    assert found == {(1, "40.500", None, 10), (3, "40.500", None, 10), (4, "40.700", None, 20), (5, "40.600", "N", 30)}


def test_a_delivery_is_loaded_once(spark, store):
    first = counts(store().load("a", crimes(spark, *FIRST)))
    assert counts(store().load("a", crimes(spark, *SECOND))) == first
    assert store().table("crime").count() == 2


def test_a_stopped_load_leaves_no_rows_and_can_be_repeated(spark, store, monkeypatch):
    store().load("a", crimes(spark, *FIRST))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(deliveries.C, "crime_fact", stop)
        with pytest.raises(RuntimeError):
            store().load("b", crimes(spark, *SECOND))
    assert store().table("location").count() == 1
    assert counts(store().load("b", crimes(spark, *SECOND)))["location"] == (1, 3)
    assert store().table("crime").count() == 6
