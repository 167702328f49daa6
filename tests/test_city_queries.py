"""City model queries against plain SQL on DuckDB."""

import pytest

from dimweave.queries import city as Q
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (Q.weather_fact, Q.WEATHER_FACT_SQL),
    (Q.listings_clean, Q.LISTINGS_CLEAN_SQL),
    (Q.host_dim, Q.HOST_DIM_SQL),
    (Q.jurisdiction_dim, Q.JURISDICTION_DIM_SQL),
    (Q.crimes_by_precinct_month, Q.CRIMES_BY_PRECINCT_MONTH_SQL),
    (Q.crime_by_weather_day, Q.CRIME_BY_WEATHER_DAY_SQL),
    (Q.host_listing_counts, Q.HOST_LISTING_COUNTS_SQL),
    (Q.crime_cells_without_listing, Q.CRIME_CELLS_WITHOUT_LISTING_SQL),
    (Q.crime_csv_landing, Q.CRIME_CSV_LANDING_SQL),
    (Q.weather_csv_landing, Q.WEATHER_CSV_LANDING_SQL),
    (Q.table_shape_profile, Q.TABLE_SHAPE_PROFILE_SQL),
    (Q.duplicate_row_profile, Q.DUPLICATE_ROW_PROFILE_SQL),
    (Q.listing_cast_failures, Q.LISTING_CAST_FAILURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same(query(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (Q.calendar_dim, Q.CALENDAR_DIM_SQL),
        (Q.listing_rejects, Q.LISTING_REJECTS_SQL),
        (Q.listing_prices_by_room_type, Q.LISTING_PRICES_BY_ROOM_TYPE_SQL),
    ],
    ids=["calendar_dim", "listing_rejects", "listing_prices_by_room_type"],
)
def test_own_queries(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same(query(spark, d), duck(d), sql)
