"""City model queries over ``crime_complaints``, ``rental_listings`` and ``weather_daily``."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave import spec as S
from dimweave.functions import id_to_int
from dimweave.operators import profile as P
from dimweave.operators import quality as Q
from dimweave.plans import city as C
from dimweave.plans import city_reports as R
from dimweave.queries._io import stored, table, written
from dimweave.sinks.files import land_parquet, write_parquet
from dimweave.workspace import scratch_path

log = logging.getLogger(__name__)

RAW_TABLES = ("crime_complaints", "rental_listings", "weather_daily")


def _raw(spark, d):
    return {n: table(spark, d, n) for n in RAW_TABLES}


def model(spark: SparkSession, tables_dir: str) -> C.CityModel:
    raw = _raw(spark, tables_dir)
    return C.build_city_model(spark, raw["crime_complaints"], raw["rental_listings"], raw["weather_daily"])


# DuckDB-dialect pieces of the expected-result SQL.
def _id(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, ' *([+-]?[0-9]+)(\\.[0-9]+)? *') "
        f"THEN TRY_CAST(regexp_extract({x}, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def _grid(x: str) -> str:
    return f"printf('%.3f', TRY_CAST({x} AS DOUBLE))"


_CALENDAR = """SELECT (row_number() OVER (ORDER BY d))::BIGINT AS date_id, CAST(d AS DATE) AS date,
       year(d)::INTEGER AS year, month(d)::INTEGER AS month, day(d)::INTEGER AS day
FROM range(DATE '2012-01-01', DATE '2019-12-31', INTERVAL 1 DAY) t(d)"""

_CLEAN = f"""SELECT {_id('id')} AS listing_id, name, {_id('host_id')} AS host_id, host_name,
       neighbourhood_group, neighbourhood, latitude, longitude, room_type, price, minimum_nights,
       number_of_reviews, last_review, reviews_per_month, calculated_host_listings_count, availability_365
FROM rental_listings WHERE {_id('id')} IS NOT NULL AND {_id('host_id')} IS NOT NULL"""


def _cm(x: str) -> str:
    return f"round(CAST(CASE WHEN {x} = 'T' THEN '0' ELSE {x} END AS DOUBLE) / 0.3937, 2)"


def _c(x: str) -> str:
    return f"CAST(trunc((CAST({x} AS DOUBLE) - 32) / 1.8) AS INTEGER)"


_WEATHER = f"""SELECT c.date_id, {_c('maximum_temperature')} AS max_temp, {_c('minimum_temperature')} AS min_temp,
       {_c('average_temperature')} AS avg_temp, {_cm('precipitation')} AS precipitation,
       {_cm('snow_fall')} AS snowfall, {_cm('snow_depth')} AS snowdepth
FROM weather_daily w JOIN ({_CALENDAR}) c ON CAST(try_strptime(w.date, '%d-%m-%Y') AS DATE) = c.date"""


def calendar_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.calendar_dim(spark).table.select(*S.DATE.names)


def weather_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, "weather", model(spark, tables_dir).weather)


WEATHER_FACT_SQL = _WEATHER


def listings_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned listings; rejects are written beside them, and all counts logged."""
    clean, rejects = C.clean_listings(table(spark, tables_dir, "rental_listings"))
    clean, rejects = written(spark, "listings-clean", clean), written(spark, "listings-rejected", rejects)
    kept, set_aside = clean.count(), rejects.count()
    log.info("%d listings before cleaning, %d after", kept + set_aside, kept)
    return clean


LISTINGS_CLEAN_SQL = _CLEAN


def listing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw listings set aside by the cleaning step."""
    clean, rejects = C.clean_listings(table(spark, tables_dir, "rental_listings"))
    return rejects


def host_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, "host", model(spark, tables_dir).host)


HOST_DIM_SQL = f"SELECT DISTINCT host_id, host_name FROM ({_CLEAN})"


def location_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).location


def listing_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, "listing", model(spark, tables_dir).listing)


def jurisdiction_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).jurisdiction


JURISDICTION_DIM_SQL = f"""
SELECT {_id('JURISDICTION_CODE')} AS jurisdiction_id, JURIS_DESC AS jdesc
FROM (SELECT DISTINCT JURISDICTION_CODE, JURIS_DESC FROM crime_complaints WHERE JURISDICTION_CODE IS NOT NULL)
"""


def crime_type_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).crime_type


def crime_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, "crime", model(spark, tables_dir).crime)


def crime_by_weather_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.crime_by_weather_day(model(spark, tables_dir))


def neighbourhood_crime_and_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.neighbourhood_crime_and_price(model(spark, tables_dir))


def crimes_by_precinct_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.crimes_by_precinct_month(model(spark, tables_dir))


CRIMES_BY_PRECINCT_MONTH_SQL = f"""
SELECT {_id('ADDR_PCT_CD')} AS precinct, c.year, c.month, count(*) AS crimes,
       count(*) FILTER (WHERE LAW_CAT_CD = 'FELONY') AS felonies,
       count(*) FILTER (WHERE LAW_CAT_CD = 'MISDEMEANOR') AS misdemeanors,
       count(*) FILTER (WHERE LAW_CAT_CD = 'VIOLATION') AS violations
FROM crime_complaints k JOIN ({_CALENDAR}) c ON CAST(try_strptime(k.RPT_DT, '%m/%d/%Y') AS DATE) = c.date
GROUP BY 1, 2, 3
"""

CRIME_BY_WEATHER_DAY_SQL = f"""
WITH cal AS ({_CALENDAR}),
k AS (SELECT c.date_id, count(*) AS crimes, count(*) FILTER (WHERE LAW_CAT_CD = 'FELONY') AS felonies
      FROM crime_complaints k JOIN cal c ON CAST(try_strptime(k.CMPLNT_FR_DT, '%m/%d/%Y') AS DATE) = c.date
      GROUP BY 1),
w AS (SELECT date_id, max(max_temp) AS max_temp, max(precipitation) AS precipitation FROM ({_WEATHER}) GROUP BY 1)
SELECT cal.date AS day, k.crimes, k.felonies, w.max_temp, w.precipitation
FROM w JOIN k USING (date_id) JOIN cal USING (date_id)
"""


def host_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, _ = C.clean_listings(table(spark, tables_dir, "rental_listings"))
    return R.host_listing_counts(clean)


HOST_LISTING_COUNTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY listings DESC, host_id))::INTEGER AS rank, host_id, listings, claimed
FROM (SELECT host_id, count(DISTINCT listing_id) AS listings,
             max({_id('calculated_host_listings_count')}) AS claimed
      FROM ({_CLEAN}) GROUP BY host_id)
ORDER BY listings DESC, host_id LIMIT 10
"""


def crime_cells_without_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    clean, _ = C.clean_listings(raw["rental_listings"])
    return R.crime_cells_without_listing(raw["crime_complaints"], clean)


CRIME_CELLS_WITHOUT_LISTING_SQL = f"""
WITH k AS (SELECT {_grid('Latitude')} AS lat, {_grid('Longitude')} AS long, count(*) AS crimes
           FROM crime_complaints GROUP BY 1, 2),
l AS (SELECT DISTINCT {_grid('latitude')} AS lat, {_grid('longitude')} AS long FROM ({_CLEAN}))
SELECT k.* FROM k WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.lat = k.lat AND l.long = k.long)
"""


def _metres(lat1: str, long1: str, lat2: str, long2: str) -> str:
    return (
        f"2 * 6371000 * asin(least(1, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({long2} - {long1}) / 2), 2))))"
    )


def listing_crime_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the crimes within 500 metres of each cleaned listing."""
    clean, _ = C.clean_listings(table(spark, tables_dir, "rental_listings"))
    return R.listing_crime_exposure(table(spark, tables_dir, "crime_complaints"), clean)


LISTING_CRIME_EXPOSURE_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS n, listing_id, TRY_CAST(latitude AS DOUBLE) AS la, TRY_CAST(longitude AS DOUBLE) AS lo
           FROM ({_CLEAN})),
c AS (SELECT TRY_CAST(Latitude AS DOUBLE) AS la, TRY_CAST(Longitude AS DOUBLE) AS lo, count(*) AS crimes,
             count(*) FILTER (LAW_CAT_CD = 'FELONY') AS felonies
      FROM crime_complaints GROUP BY 1, 2),
near AS (SELECT n, sum(crimes) AS crimes, sum(felonies) AS felonies
         FROM l JOIN c ON abs(c.la - l.la) < 0.01 AND {_metres('l.la', 'l.lo', 'c.la', 'c.lo')} <= 500 GROUP BY 1)
SELECT listing_id, CASE WHEN la + lo IS NOT NULL THEN coalesce(crimes, 0) END::BIGINT AS crimes,
       CASE WHEN la + lo IS NOT NULL THEN coalesce(felonies, 0) END::BIGINT AS felonies
FROM l LEFT JOIN near USING (n)
"""


def crime_cell_neighbourhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give each crime cell without a listing the neighbourhood of the nearest one."""
    clean, _ = C.clean_listings(table(spark, tables_dir, "rental_listings"))
    return R.crime_cell_neighbourhoods(table(spark, tables_dir, "crime_complaints"), clean)


CRIME_CELL_NEIGHBOURHOODS_SQL = f"""
WITH k AS (SELECT lat, long, crimes FROM ({CRIME_CELLS_WITHOUT_LISTING_SQL}) WHERE lat IS NOT NULL AND long IS NOT NULL),
l AS (SELECT DISTINCT neighbourhood_group, neighbourhood, TRY_CAST(latitude AS DOUBLE) AS la, TRY_CAST(longitude AS DOUBLE) AS lo
      FROM ({_CLEAN}) WHERE neighbourhood_group IS NOT NULL AND neighbourhood IS NOT NULL AND la + lo IS NOT NULL),
d AS (SELECT lat, long, crimes, neighbourhood_group, neighbourhood,
             {_metres('lat::DOUBLE', 'long::DOUBLE', 'la', 'lo')} AS distance_m FROM k, l)
SELECT lat, long, neighbourhood_group, neighbourhood, distance_m, crimes FROM d
QUALIFY row_number() OVER (PARTITION BY lat, long ORDER BY round(distance_m, 6), neighbourhood_group, neighbourhood) = 1
"""


def precinct_dashboard_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crimes per precinct and day beside two sums of seven days, as a stored table."""
    return stored(spark, S.PRECINCT_DAYS, R.precinct_days(table(spark, tables_dir, "crime_complaints")))


PRECINCT_DASHBOARD_DAILY_SQL = f"""
WITH r AS (SELECT {_id('ADDR_PCT_CD')} AS precinct, d.date AS day
           FROM crime_complaints c JOIN ({_CALENDAR}) d ON TRY_CAST(try_strptime(c.RPT_DT, '%-m/%-d/%Y') AS DATE) = d.date),
s AS (SELECT * FROM r WHERE precinct IS NOT NULL),
g AS (SELECT precinct, day::DATE AS day FROM (SELECT DISTINCT precinct FROM s),
             (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM s))
SELECT g.precinct, g.day, count(s.day) FILTER (s.day = g.day) AS crimes,
       count(s.day) FILTER (s.day > g.day - 7) AS last_7_days, count(s.day) FILTER (s.day <= g.day - 7) AS previous_7_days
FROM g LEFT JOIN s ON s.precinct = g.precinct AND s.day BETWEEN g.day - 13 AND g.day GROUP BY ALL
"""


# Landing ---------------------------------------------------------------------------


def crime_csv_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw crime text as ten Parquet parts and read the dataset back."""
    out = scratch_path(spark, "crime-landing")
    started = time.perf_counter()
    land_parquet(table(spark, tables_dir, "crime_complaints"), out, parts=10)
    log.info("crime landing took %.3f s", time.perf_counter() - started)
    return spark.read.parquet(out)


CRIME_CSV_LANDING_SQL = "SELECT * FROM crime_complaints"


def weather_csv_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw weather text with underscores removed from its headers."""
    out = scratch_path(spark, "weather-landing")
    write_parquet(C.normalize_headers(table(spark, tables_dir, "weather_daily")), out)
    return spark.read.parquet(out)


WEATHER_CSV_LANDING_SQL = """
SELECT date, maximum_temperature AS maximumtemperature, minimum_temperature AS minimumtemperature,
       average_temperature AS averagetemperature, precipitation, snow_fall AS snowfall, snow_depth AS snowdepth
FROM weather_daily
"""


# Profiles and checks -----------------------------------------------------------------


def table_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_shape(_raw(spark, tables_dir))


TABLE_SHAPE_PROFILE_SQL = """
SELECT 'crime_complaints' AS table_name, count(*) AS rows, 29 AS columns FROM crime_complaints
UNION ALL SELECT 'rental_listings', count(*), 16 FROM rental_listings
UNION ALL SELECT 'weather_daily', count(*), 7 FROM weather_daily
"""


def duplicate_row_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_duplicates(_raw(spark, tables_dir))


DUPLICATE_ROW_PROFILE_SQL = """
SELECT 'crime_complaints' AS table_name, (SELECT sum(n) FROM (SELECT r, count(*) AS n FROM crime_complaints r GROUP BY r HAVING count(*) > 1)) AS duplicate_rows
UNION ALL SELECT 'rental_listings', (SELECT sum(n) FROM (SELECT r, count(*) AS n FROM rental_listings r GROUP BY r HAVING count(*) > 1))
UNION ALL SELECT 'weather_daily', (SELECT sum(n) FROM (SELECT r, count(*) AS n FROM weather_daily r GROUP BY r HAVING count(*) > 1))
"""


def null_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_nulls(_raw(spark, tables_dir))


def null_histogram_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = table(spark, tables_dir, "rental_listings")
    return P.profile_null_histogram(
        {
            "rental_listings": listings,
            "crime_complaints": table(spark, tables_dir, "crime_complaints"),
            "rental_listings_valid_host": listings.where(id_to_int("host_id").isNotNull()),
        }
    )


def sparsest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.sparsest_rows(table(spark, tables_dir, "rental_listings"), k=10)


def listing_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = table(spark, tables_dir, "rental_listings")
    host_ok = id_to_int("host_id").isNotNull()
    return listings.agg(
        F.count_if(host_ok).alias("host_ok"),
        F.count_if(host_ok & id_to_int("id").isNull()).alias("rows"),
    )


LISTING_CAST_FAILURES_SQL = f"""
SELECT count(*) FILTER (WHERE {_id('host_id')} IS NOT NULL) AS host_ok,
       count(*) FILTER (WHERE {_id('host_id')} IS NOT NULL AND {_id('id')} IS NULL) AS rows
FROM rental_listings
"""


def city_load_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    m = C.build_city_model(spark, raw["crime_complaints"], raw["rental_listings"], raw["weather_daily"])
    return Q.reconcile_counts(
        {
            "crime": (raw["crime_complaints"], m.crime),
            "listing": (m.listings_clean, m.listing),
            "weather": (raw["weather_daily"], m.weather),
        }
    )


def column_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    tables = m.tables()
    order = [S.LOCATION, S.LISTING, S.DATE, S.WEATHER, S.JURISDICTION, S.CRIME_TYPE, S.CRIME]
    return Q.not_null_violations({s.name: (tables[s.name], list(s.not_null)) for s in order})


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    # Written once: each reference reads two columns, not the plan of a whole fact.
    tables = {name: written(spark, name, rows) for name, rows in m.tables().items()}
    refs = []
    for child in (S.LISTING, S.WEATHER, S.CRIME):
        for col, parent, pcol in child.references:
            refs.append((f"{child.name}.{col}", tables[child.name], col, tables[parent], pcol))
    return Q.foreign_key_report(refs)


def model_table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three crime rows with the smallest crime_id, numbered 1..3."""
    crime = model(spark, tables_dir).crime
    order = [F.col(c).asc_nulls_first() for c in crime.columns]
    from pyspark.sql import Window

    top = crime.orderBy(*order).limit(3)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "crime_id",
        "precinct",
        "start_date_id",
        "rpt_date_id",
        "law_cat_cd",
        "completed",
    )


# Expected-result SQL generated from the raw column lists -----------------------------------

_RAW_COLUMNS = {
    "crime_complaints": S.CRIME_RAW_FIELDS,
    "rental_listings": S.LISTING_RAW_FIELDS,
    "weather_daily": (
        "date", "maximum_temperature", "minimum_temperature", "average_temperature",
        "precipitation", "snow_fall", "snow_depth",
    ),
}


def _nulls_expr(cols) -> str:
    return " + ".join(f'CAST("{c}" IS NULL AS INTEGER)' for c in cols)


NULL_COUNT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM {t}) WHERE nulls > 0"
    for t, cols in _RAW_COLUMNS.items()
    for c in cols
)

NULL_HISTOGRAM_PROFILE_SQL = f"""
SELECT 'rental_listings' AS table_name, ({_nulls_expr(S.LISTING_RAW_FIELDS)})::INTEGER AS null_fields, count(*) AS rows
FROM rental_listings GROUP BY 2
UNION ALL
SELECT 'crime_complaints', ({_nulls_expr(S.CRIME_RAW_FIELDS)})::INTEGER, count(*) FROM crime_complaints GROUP BY 2
UNION ALL
SELECT 'rental_listings_valid_host', ({_nulls_expr(S.LISTING_RAW_FIELDS)})::INTEGER, count(*)
FROM rental_listings WHERE {_id('host_id')} IS NOT NULL GROUP BY 2
"""

_SPARSE_ORDER = "null_fields DESC, " + ", ".join(f'"{c}" ASC NULLS FIRST' for c in S.LISTING_RAW_FIELDS)
SPARSEST_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY {_SPARSE_ORDER}))::INTEGER AS rank, * FROM (
  SELECT *, ({_nulls_expr(S.LISTING_RAW_FIELDS)})::INTEGER AS null_fields FROM rental_listings)
ORDER BY {_SPARSE_ORDER} LIMIT 10
"""

CITY_LOAD_RECONCILE_SQL = f"""
SELECT 'crime' AS table_name, count(*) AS before, count(*) AS after, true AS same FROM crime_complaints
UNION ALL
SELECT 'listing', count(*), count(*), true FROM ({_CLEAN})
UNION ALL
SELECT 'weather', (SELECT count(*) FROM weather_daily), (SELECT count(*) FROM ({_WEATHER})),
       (SELECT count(*) FROM weather_daily) = (SELECT count(*) FROM ({_WEATHER}))
"""

# The location, crime type, listing and crime tables carry generated IDs, so
# their expected-result SQL resolves each ID to its natural key.
LOCATION_DIM_CELLS_SQL = f"""
WITH l AS (SELECT {_grid('latitude')} AS lat, {_grid('longitude')} AS long,
                  neighbourhood_group AS g, neighbourhood AS n FROM ({_CLEAN})),
k AS (SELECT {_grid('Latitude')} AS lat, {_grid('Longitude')} AS long FROM crime_complaints),
cells AS (SELECT DISTINCT lat, long FROM (SELECT lat, long FROM l UNION ALL SELECT lat, long FROM k)
          WHERE lat IS NOT NULL OR long IS NOT NULL),
h AS (SELECT lat, long, g, n FROM (
        SELECT *, row_number() OVER (PARTITION BY lat, long ORDER BY g NULLS FIRST, n NULLS FIRST) AS rn FROM l)
      WHERE rn = 1)
SELECT h.g AS neighbourhood_group, h.n AS neighbourhood, c.long, c.lat
FROM cells c LEFT JOIN h ON c.lat IS NOT DISTINCT FROM h.lat AND c.long IS NOT DISTINCT FROM h.long
"""

CRIME_TYPE_TUPLES_SQL = f"""
SELECT {_id('KY_CD')} AS ky_cd, OFNS_DESC AS ofns_desc, {_id('PD_CD')} AS pd_cd, PD_DESC AS pd_desc
FROM (SELECT DISTINCT KY_CD, OFNS_DESC, PD_CD, PD_DESC FROM crime_complaints)
"""

LISTING_FACT_BY_CELL_SQL = f"""
WITH cells AS ({LOCATION_DIM_CELLS_SQL})
SELECT listing_id, name, host_id, c.lat AS cell_lat, c.long AS cell_long, room_type,
       {_id('price')} AS price, {_id('minimum_nights')} AS minimum_nights,
       {_id('number_of_reviews')} AS number_of_reviews,
       CAST(try_strptime(last_review, '%Y-%m-%d') AS DATE) AS last_review,
       TRY_CAST(reviews_per_month AS DOUBLE) AS reviews_per_month,
       {_id('calculated_host_listings_count')} AS calculated_host_listings_count,
       {_id('availability_365')} AS availability_365
FROM ({_CLEAN}) x LEFT JOIN cells c ON {_grid('x.latitude')} = c.lat AND {_grid('x.longitude')} = c.long
"""

CRIME_FACT_BY_KEYS_SQL = f"""
WITH cal AS ({_CALENDAR}), cells AS ({LOCATION_DIM_CELLS_SQL}),
t AS (SELECT ky_cd, pd_cd, ofns_desc, pd_desc FROM (
        SELECT *, row_number() OVER (PARTITION BY ky_cd, pd_cd ORDER BY ofns_desc NULLS FIRST, pd_desc NULLS FIRST) AS rn
        FROM ({CRIME_TYPE_TUPLES_SQL}) WHERE ky_cd IS NOT NULL AND pd_cd IS NOT NULL) WHERE rn = 1),
j AS (SELECT jdesc, min(jurisdiction_id) AS jurisdiction_id FROM ({JURISDICTION_DIM_SQL}) GROUP BY jdesc)
SELECT {_id('CMPLNT_NUM')} AS crime_id, {_id('ADDR_PCT_CD')} AS precinct, cells.lat AS cell_lat, cells.long AS cell_long,
       s.date_id AS start_date_id, e.date_id AS end_date_id, CRM_ATPT_CPTD_CD AS completed, HADEVELOPT AS hadevelopt,
       {_id('HOUSING_PSA')} AS housing_psa, j.jurisdiction_id, LAW_CAT_CD AS law_cat_cd,
       LOC_OF_OCCUR_DESC AS loc_of_occur_desc, PARKS_NM AS parks_nm, PATROL_BORO AS patrol_boro,
       t.ofns_desc AS type_ofns_desc, t.pd_desc AS type_pd_desc, PREM_TYP_DESC AS prem_typ_desc,
       r.date_id AS rpt_date_id, STATION_NAME AS station_name, SUSP_AGE_GROUP AS susp_age_group,
       SUSP_RACE AS susp_race, SUSP_SEX AS susp_sex, VIC_AGE_GROUP AS vic_age_group, VIC_RACE AS vic_race,
       VIC_SEX AS vic_sex, TRANSIT_DISTRICT AS transit_district
FROM crime_complaints k
LEFT JOIN t ON {_id('k.KY_CD')} = t.ky_cd AND {_id('k.PD_CD')} = t.pd_cd
LEFT JOIN j ON k.JURIS_DESC = j.jdesc
LEFT JOIN cells ON {_grid('k.Latitude')} = cells.lat AND {_grid('k.Longitude')} = cells.long
LEFT JOIN cal s ON CAST(try_strptime(k.CMPLNT_FR_DT, '%m/%d/%Y') AS DATE) = s.date
LEFT JOIN cal e ON CAST(try_strptime(k.CMPLNT_TO_DT, '%m/%d/%Y') AS DATE) = e.date
LEFT JOIN cal r ON CAST(try_strptime(k.RPT_DT, '%m/%d/%Y') AS DATE) = r.date
"""

NEIGHBOURHOOD_CRIME_AND_PRICE_SQL = f"""
WITH cells AS ({LOCATION_DIM_CELLS_SQL}),
lf AS ({LISTING_FACT_BY_CELL_SQL}),
cf AS ({CRIME_FACT_BY_KEYS_SQL}),
h AS (SELECT * FROM cells WHERE neighbourhood_group IS NOT NULL AND neighbourhood IS NOT NULL),
ls AS (SELECT h.neighbourhood_group, h.neighbourhood, count(lf.cell_lat) AS listings, avg(lf.price) AS avg_price
       FROM h LEFT JOIN lf ON lf.cell_lat = h.lat AND lf.cell_long = h.long GROUP BY 1, 2),
cs AS (SELECT h.neighbourhood_group, h.neighbourhood, count(cf.cell_lat) AS crimes
       FROM h LEFT JOIN cf ON cf.cell_lat = h.lat AND cf.cell_long = h.long GROUP BY 1, 2)
SELECT ls.neighbourhood_group, ls.neighbourhood, ls.listings, ls.avg_price, cs.crimes
FROM ls JOIN cs USING (neighbourhood_group, neighbourhood)
"""



def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated and NULL primary keys of the built city and warehouse tables."""
    from dimweave.plans import music as M

    m = model(spark, tables_dir)
    ev = M.stage_events(table(spark, tables_dir, "play_log"))
    so = M.stage_songs(table(spark, tables_dir, "song_files"))
    fact = written(spark, "songplays", M.songplays_refresh(ev, so))
    return Q.primary_key_report(
        {
            "host": (m.host, ["host_id"]),
            "listing": (m.listing, ["listing_id"]),
            "weather": (m.weather, ["date_id"]),
            "jurisdiction": (m.jurisdiction, ["jurisdiction_id"]),
            "crime": (m.crime, ["crime_id"]),
            "users": (M.users_distinct(ev), ["user_id"]),
            "songs": (M.songs_distinct(so), ["song_id"]),
            "artists": (M.artists_distinct(so), ["artist_id"]),
            "time": (M.time_per_play(fact), ["start_time"]),
            "songplays": (fact, ["songplay_id"]),
        }
    )


def _key_report_sql(name: str, source: str, key: str) -> str:
    return f"""SELECT '{name}' AS table_name,
       (SELECT count(*) FROM (SELECT {key} FROM ({source}) WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM ({source}) WHERE {key} IS NULL) AS null_keys"""


def _primary_key_check_sql() -> str:
    from dimweave.queries import music as MQ

    crime_ids = f"SELECT {_id('CMPLNT_NUM')} AS crime_id FROM crime_complaints"
    parts = [
        _key_report_sql("host", HOST_DIM_SQL, "host_id"),
        _key_report_sql("listing", _CLEAN, "listing_id"),
        _key_report_sql("weather", _WEATHER, "date_id"),
        _key_report_sql("jurisdiction", JURISDICTION_DIM_SQL, "jurisdiction_id"),
        _key_report_sql("crime", crime_ids, "crime_id"),
        _key_report_sql("users", MQ.USERS_DIM_DISTINCT_SQL, "user_id"),
        _key_report_sql("songs", MQ.SONGS_DIM_DISTINCT_SQL, "song_id"),
        _key_report_sql("artists", MQ.ARTISTS_DIM_DISTINCT_SQL, "artist_id"),
        _key_report_sql("time", MQ.TIME_DIM_PER_PLAY_SQL, "start_time"),
        _key_report_sql("songplays", MQ.SONGPLAYS_REFRESH_SQL, "songplay_id"),
    ]
    return "\nUNION ALL\n".join(parts)


PRIMARY_KEY_CHECK_SQL = _primary_key_check_sql()


CALENDAR_DIM_SQL = f"SELECT date_id, year, month, day FROM ({_CALENDAR})"

LISTING_REJECTS_SQL = f"""
SELECT * FROM rental_listings WHERE {_id('id')} IS NULL OR {_id('host_id')} IS NULL
"""

MODEL_TABLE_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY crime_id NULLS FIRST, precinct NULLS FIRST, start_date_id NULLS FIRST,
        rpt_date_id NULLS FIRST, law_cat_cd NULLS FIRST, completed NULLS FIRST))::INTEGER AS rank,
       crime_id, precinct, start_date_id, rpt_date_id, law_cat_cd, completed
FROM ({CRIME_FACT_BY_KEYS_SQL})
ORDER BY crime_id NULLS FIRST, precinct NULLS FIRST, start_date_id NULLS FIRST,
         rpt_date_id NULLS FIRST, law_cat_cd NULLS FIRST, completed NULLS FIRST
LIMIT 3
"""


def _nulls_row(table: str, source: str, column: str, expr: str | None = None) -> str:
    return f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER (WHERE {expr or column} IS NULL) AS violations FROM ({source})"


COLUMN_CONSTRAINT_CHECK_SQL = "\nUNION ALL\n".join(
    [
        _nulls_row("location", LOCATION_DIM_CELLS_SQL, "lat"),
        _nulls_row("location", LOCATION_DIM_CELLS_SQL, "long"),
        _nulls_row("listing", LISTING_FACT_BY_CELL_SQL, "host_id"),
        _nulls_row("listing", LISTING_FACT_BY_CELL_SQL, "location_id", "cell_lat"),
        _nulls_row("date", _CALENDAR, "year"),
        _nulls_row("date", _CALENDAR, "month"),
        _nulls_row("date", _CALENDAR, "day"),
        *[_nulls_row("weather", _WEATHER, c) for c in ("max_temp", "min_temp", "avg_temp", "precipitation", "snowfall", "snowdepth")],
        _nulls_row("jurisdiction", JURISDICTION_DIM_SQL, "jdesc"),
        _nulls_row("crime_type", CRIME_TYPE_TUPLES_SQL, "ky_cd"),
        *[
            _nulls_row("crime", CRIME_FACT_BY_KEYS_SQL, c)
            for c in ("precinct", "start_date_id", "completed", "law_cat_cd", "rpt_date_id")
        ],
    ]
)


def _orphans_row(reference: str, child: str, column: str, parent: str, parent_column: str) -> str:
    return (
        f"SELECT '{reference}' AS reference, count(*) AS orphans FROM ({child}) c "
        f"WHERE c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({parent}) p WHERE p.{parent_column} = c.{column})"
    )


# Generated IDs stand for natural keys here: a listing or crime refers to a
# location through its cell, and to a crime type through its code pair.
_LOCATION_KEYS = "SELECT lat || '|' || long AS k FROM (" + LOCATION_DIM_CELLS_SQL + ")"
_LISTING_CELLS = "SELECT *, cell_lat || '|' || cell_long AS cell FROM (" + LISTING_FACT_BY_CELL_SQL + ")"
_CRIME_CELLS = "SELECT *, cell_lat || '|' || cell_long AS cell FROM (" + CRIME_FACT_BY_KEYS_SQL + ")"
_CRIME_TYPE_KEYS = "SELECT ofns_desc || '|' || pd_desc AS k FROM (" + CRIME_TYPE_TUPLES_SQL + ")"
_CRIME_TYPES = "SELECT *, type_ofns_desc || '|' || type_pd_desc AS tkey FROM (" + CRIME_FACT_BY_KEYS_SQL + ")"

FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    [
        _orphans_row("listing.host_id", LISTING_FACT_BY_CELL_SQL, "host_id", HOST_DIM_SQL, "host_id"),
        _orphans_row("listing.location_id", _LISTING_CELLS, "cell", _LOCATION_KEYS, "k"),
        _orphans_row("weather.date_id", _WEATHER, "date_id", _CALENDAR, "date_id"),
        _orphans_row("crime.location_id", _CRIME_CELLS, "cell", _LOCATION_KEYS, "k"),
        _orphans_row("crime.start_date_id", CRIME_FACT_BY_KEYS_SQL, "start_date_id", _CALENDAR, "date_id"),
        _orphans_row("crime.end_date_id", CRIME_FACT_BY_KEYS_SQL, "end_date_id", _CALENDAR, "date_id"),
        _orphans_row("crime.rpt_date_id", CRIME_FACT_BY_KEYS_SQL, "rpt_date_id", _CALENDAR, "date_id"),
        _orphans_row("crime.jurisdiction_id", CRIME_FACT_BY_KEYS_SQL, "jurisdiction_id", JURISDICTION_DIM_SQL, "jurisdiction_id"),
        _orphans_row("crime.ctype_id", _CRIME_TYPES, "tkey", _CRIME_TYPE_KEYS, "k"),
    ]
)


def listing_prices_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, mean price and mean availability per borough group and room type."""
    clean, _ = C.clean_listings(table(spark, tables_dir, "rental_listings"))
    return R.listing_prices_by_room_type(clean)


LISTING_PRICES_BY_ROOM_TYPE_SQL = f"""
SELECT neighbourhood_group, room_type, count(*) AS listings,
       avg({_id('price')}) AS avg_price, avg({_id('availability_365')}) AS avg_availability
FROM ({_CLEAN}) GROUP BY neighbourhood_group, room_type
"""
