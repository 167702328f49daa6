"""Tables that are kept and refreshed: dashboard days, snapshots, and declared text lengths."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from dimweave import spec as S
from dimweave.plans.jobs import LIMITED_MODEL
from dimweave.plans.snapshots import refresh_snapshot
from dimweave.queries import city, music
from dimweave.sinks import tables as T
from tests.conftest import assert_same, data_dir, duck, rows_of


@pytest.fixture
def namespace(spark, tmp_path):
    name = f"kept_{uuid.uuid4().hex[:8]}"
    T.create_namespace(spark, name, f"{tmp_path}/tables")
    return name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (city.precinct_dashboard_daily, city.PRECINCT_DASHBOARD_DAILY_SQL),
        (music.warehouse_text_limits, music.WAREHOUSE_TEXT_LIMITS_SQL),
    ],
    ids=["precinct_dashboard_daily", "warehouse_text_limits"],
)
def test_query_matches_sql(spark, folder, query, sql):
    assert_same(query(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def test_a_snapshot_replaces_the_stored_table(spark, namespace):
    schema = "id int, name string, price int"
    table = T.create_table(spark, namespace, S.spec("items", schema))
    changes = T.create_table(spark, namespace, S.spec("changes", "id int, change string, old_price int, new_price int"))
    old = [(1, "a", 5), (2, "b", None), (3, "c", 7), (4, "d", 9), (4, "d", 8), (5, "e", None)]
    new = [(1, "renamed", 5), (2, "b", None), (3, "c", 8), (4, "d", 8), (5, "e", 1), (6, "f", None), (6, "f", 3)]
    spark.createDataFrame(old, schema).write.insertInto(table)
    refresh = lambda rows: refresh_snapshot(spark, table, changes, spark.createDataFrame(rows, schema), "id", "price")
    assert rows_of(refresh(new)) == rows_of(spark.createDataFrame(
        [(1, "same", 5, 5), (2, "same", None, None), (3, "changed", 7, 8), (4, "same", 8, 8), (5, "changed", None, 1), (6, "new", None, 3)],
        "id int, change string, old_price int, new_price int",
    ))
    assert rows_of(spark.table(table)) == rows_of(spark.createDataFrame(new, schema))
    assert {row.change for row in refresh(new).collect()} == {"same"}
    assert {row.change for row in refresh([]).collect()} == {"gone"}
    assert spark.table(table).count() == 0


def test_every_text_column_has_a_declared_length():
    for table in LIMITED_MODEL:
        assert set(table.max_length) == {name for name, kind in table.columns if kind == "string"}


def test_a_selected_namespace_is_left_again(spark, namespace):
    before = spark.catalog.currentDatabase()
    T.create_table(spark, namespace, S.spec("bare", "id int"))
    with pytest.raises(RuntimeError):
        with T.selected_namespace(spark, namespace):
            assert spark.table("bare").count() == 0
            raise RuntimeError
    assert spark.catalog.currentDatabase() == before
