"""City tables with generated IDs, compared with SQL through their natural keys."""

import pytest
from pyspark.sql import functions as F

from dimweave.plans import city as C
from dimweave.queries import city as Q
from tests.conftest import assert_same, data_dir, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_location_dim(spark, folder):
    d = data_dir(folder)
    loc = Q.location_dim(spark, d)
    ids = [r[0] for r in loc.select("location_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) >= 1
    assert_same(loc.drop("location_id"), duck(d), Q.LOCATION_DIM_CELLS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_crime_type_dim(spark, folder):
    d = data_dir(folder)
    ct = Q.crime_type_dim(spark, d)
    ids = [r[0] for r in ct.select("ctype_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) >= 1
    assert_same(ct.drop("ctype_id"), duck(d), Q.CRIME_TYPE_TUPLES_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_fact(spark, folder):
    d = data_dir(folder)
    m = Q.model(spark, d)
    loc = m.location.select("location_id", F.col("lat").alias("cell_lat"), F.col("long").alias("cell_long"))
    lf = m.listing.join(loc, "location_id", "left")
    cols = [
        "listing_id", "name", "host_id", "cell_lat", "cell_long", "room_type", "price", "minimum_nights",
        "number_of_reviews", "last_review", "reviews_per_month", "calculated_host_listings_count", "availability_365",
    ]
    assert_same(lf.select(*cols), duck(d), Q.LISTING_FACT_BY_CELL_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_crime_fact(spark, folder):
    d = data_dir(folder)
    m = Q.model(spark, d)
    loc = m.location.select("location_id", F.col("lat").alias("cell_lat"), F.col("long").alias("cell_long"))
    ct = m.crime_type.select(
        "ctype_id", F.col("ofns_desc").alias("type_ofns_desc"), F.col("pd_desc").alias("type_pd_desc")
    )
    cf = m.crime.join(loc, "location_id", "left").join(ct, "ctype_id", "left")
    cols = [
        "crime_id", "precinct", "cell_lat", "cell_long", "start_date_id", "end_date_id", "completed",
        "hadevelopt", "housing_psa", "jurisdiction_id", "law_cat_cd", "loc_of_occur_desc", "parks_nm",
        "patrol_boro", "type_ofns_desc", "type_pd_desc", "prem_typ_desc", "rpt_date_id", "station_name",
        "susp_age_group", "susp_race", "susp_sex", "vic_age_group", "vic_race", "vic_sex", "transit_district",
    ]
    assert m.crime.count() == spark.read.parquet(f"{d}/crime_complaints.parquet").count()
    assert_same(cf.select(*cols), duck(d), Q.CRIME_FACT_BY_KEYS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "query,sql",
    [
        (Q.null_count_profile, Q.NULL_COUNT_PROFILE_SQL),
        (Q.null_histogram_profile, Q.NULL_HISTOGRAM_PROFILE_SQL),
        (Q.sparsest_rows, Q.SPARSEST_ROWS_SQL),
        (Q.city_load_reconcile, Q.CITY_LOAD_RECONCILE_SQL),
        (Q.neighbourhood_crime_and_price, Q.NEIGHBOURHOOD_CRIME_AND_PRICE_SQL),
    ],
    ids=["null_count", "null_histogram", "sparsest_rows", "reconcile", "neighbourhood"],
)
def test_reports(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same(query(spark, d), duck(d), sql)


def test_calendar():
    from dimweave.sources.calendar import days_in_range

    assert days_in_range("2012-01-01", "2019-12-31") == 2921
    assert days_in_range("2012-01-02", "2012-01-01") == 0


def test_calendar_ids(spark):
    from dimweave.plans.city import calendar_dim

    cal = calendar_dim(spark).table
    assert cal.count() == 2921
    assert cal.where(F.col("date") == F.lit("2016-01-01").cast("date")).first()["date_id"] == 1462


def test_model_preview_takes_smallest_ids(spark):
    d = data_dir("sf0.01")
    got = Q.model_table_preview(spark, d).collect()
    ids = sorted(r["crime_id"] for r in Q.crime_fact(spark, d).select("crime_id").collect() if r["crime_id"] is not None)
    assert [r["rank"] for r in got] == [1, 2, 3]
    assert [r["crime_id"] for r in got] == ids[:3]


@pytest.mark.parametrize("folder", FOLDERS)
def test_constraint_and_key_reports_have_every_row(spark, folder):
    d = data_dir(folder)
    nn = Q.column_constraint_check(spark, d).collect()
    assert len(nn) == 2 + 2 + 3 + 6 + 1 + 1 + 5
    fk = {r["reference"]: r["orphans"] for r in Q.foreign_key_check(spark, d).collect()}
    assert set(fk) == {
        "listing.host_id", "listing.location_id", "weather.date_id", "crime.location_id",
        "crime.start_date_id", "crime.end_date_id", "crime.rpt_date_id", "crime.jurisdiction_id", "crime.ctype_id",
    }
    assert all(v == 0 for v in fk.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_primary_key_check(spark, folder):
    d = data_dir(folder)
    assert_same(Q.primary_key_check(spark, d), duck(d), Q.PRIMARY_KEY_CHECK_SQL)


@pytest.mark.parametrize(
    "query,sql",
    [
        (Q.model_table_preview, Q.MODEL_TABLE_PREVIEW_SQL),
        (Q.column_constraint_check, Q.COLUMN_CONSTRAINT_CHECK_SQL),
        (Q.foreign_key_check, Q.FOREIGN_KEY_CHECK_SQL),
    ],
    ids=["preview", "not_null", "foreign_keys"],
)
def test_checks_match_sql(spark, query, sql):
    d = data_dir("sf0.01")
    assert_same(query(spark, d), duck(d), sql)


def test_crimes_are_not_gathered_by_jurisdiction(spark, capsys):
    """Most complaints share one jurisdiction, so a shuffle by it would put them all into one task."""
    raw = ["CMPLNT_NUM", "ADDR_PCT_CD", "HOUSING_PSA", "CRM_ATPT_CPTD_CD", "KY_CD", "PD_CD", "JURIS_DESC", "Latitude", "Longitude"]
    raw += ["CMPLNT_FR_DT", "CMPLNT_TO_DT", "RPT_DT", *C._CRIME_TEXT.values()]
    crimes = spark.range(20).select(*(F.col("id").cast("string").alias(c) for c in raw))
    types = crimes.select(F.col("KY_CD").cast("int").alias("ky_cd"), F.col("PD_CD").cast("int").alias("pd_cd")).distinct()
    types = types.select("*", F.lit("o").alias("ofns_desc"), F.lit("p").alias("pd_desc"), (F.col("ky_cd") + 100).cast("long").alias("ctype_id"))
    locations = spark.createDataFrame([(1, "1.000", "1.000")], "location_id long, lat string, long string")
    codes = spark.range(20).select(F.col("id").cast("int").alias("jurisdiction_id"), F.col("id").cast("string").alias("jdesc"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = C.crime_fact(crimes, types, codes, locations, C.calendar_dim(spark))
        fact.explain()
        # The grid cells, of which there are many, are the only table joined by a shuffle.
        assert capsys.readouterr().out.count("SortMergeJoin") == 1
        assert sorted((r.crime_id, r.ctype_id, r.jurisdiction_id) for r in fact.collect()) == [(i, i + 100, i) for i in range(20)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
