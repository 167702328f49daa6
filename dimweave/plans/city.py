"""City model: crime complaints, rental listings and daily weather.

Eight tables share a calendar (``date``) and a location dimension built from
three-decimal grid cells:

* ``date`` - one row per day of the calendar range, ``date_id`` counting from 1.
* ``weather`` - daily readings in Celsius and centimetres, by ``date_id``.
* ``host`` - distinct (host_id, host_name) pairs of the cleaned listings.
* ``location`` - one row per grid cell seen in listings or crimes.
* ``listing`` - cleaned listings with typed measures and their cell.
* ``jurisdiction`` - distinct jurisdiction codes with their descriptions.
* ``crime_type`` - distinct offence code and description combinations.
* ``crime`` - every complaint with references to all of the above.

Raw CSV inputs are all text.  IDs and measures are read with the integer rule
of :func:`dimweave.functions.id_to_int`; listings whose ``id`` or ``host_id``
fails it are set aside as rejects.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave import spec as S
from dimweave.functions import (
    fahrenheit_to_celsius,
    id_to_int,
    inches_to_cm,
    parse_date,
    replace_sentinel,
    to_number,
)
from dimweave.functions.grid import has_coordinate, with_grid
from dimweave.operators.joins import lookup_first
from dimweave.operators.ordering import surrogate_key
from dimweave.sources.calendar import date_range, days_in_range

CALENDAR_START = "2012-01-01"
CALENDAR_END = "2019-12-31"  # excluded


def normalize_headers(df: DataFrame, remove: str = "_") -> DataFrame:
    """Remove every ``remove`` character from column names; fail on a collision."""
    names = [c.replace(remove, "") for c in df.columns]
    if len(set(names)) != len(names):
        seen, dup = set(), []
        for n in names:
            if n in seen:
                dup.append(n)
            seen.add(n)
        raise ValueError(f"removing {remove!r} from column names makes duplicates: {sorted(set(dup))}")
    return df.toDF(*names)


# Dimensions ----------------------------------------------------------------------


@dataclass(frozen=True)
class Calendar:
    """The date dimension and its known size."""

    table: DataFrame
    start: str
    end: str

    @property
    def rows(self) -> int:
        return days_in_range(self.start, self.end)


def calendar_dim(spark, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Calendar:
    """``date_id, year, month, day`` for each day of [start, end)."""
    days = date_range(spark, start, end)
    table = days.select(
        (F.datediff("d", F.lit(start).cast("date")) + 1).cast("bigint").alias("date_id"),
        F.year("d").alias("year"),
        F.month("d").alias("month"),
        F.dayofmonth("d").alias("day"),
        F.col("d").alias("date"),
    )
    return Calendar(table, start, end)


def _date_ids(calendar: Calendar) -> DataFrame:
    # The calendar has a fixed number of rows (days in its range), so it is
    # broadcast: a date lookup never shuffles the fact.
    return F.broadcast(calendar.table.select("date", "date_id"))


def weather_fact(raw: DataFrame, calendar: Calendar) -> DataFrame:
    """Daily readings converted to Celsius and centimetres, keyed by ``date_id``.

    Accepts the raw headers with or without underscores.  Days outside the
    calendar are dropped; repeated rows stay repeated.
    """
    w = normalize_headers(raw)
    typed = w.select(
        parse_date("date", "d-M-yyyy").alias("date"),
        fahrenheit_to_celsius("maximumtemperature").alias("max_temp"),
        fahrenheit_to_celsius("minimumtemperature").alias("min_temp"),
        fahrenheit_to_celsius("averagetemperature").alias("avg_temp"),
        inches_to_cm(replace_sentinel("precipitation")).alias("precipitation"),
        inches_to_cm(replace_sentinel("snowfall")).alias("snowfall"),
        inches_to_cm(replace_sentinel("snowdepth")).alias("snowdepth"),
    )
    return typed.join(_date_ids(calendar), "date").select(*S.WEATHER.names)


def clean_listings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw listings into (clean, rejects) by the integer rule on both IDs.

    Clean rows carry ``listing_id`` and ``host_id`` as integers and every
    other column as the original text; rejects are the raw rows unchanged.
    """
    checked = raw.withColumn("_lid", id_to_int("id")).withColumn("_hid", id_to_int("host_id"))
    ok = F.col("_lid").isNotNull() & F.col("_hid").isNotNull()
    rest = [c for c in S.LISTING_RAW_FIELDS if c not in ("id", "host_id")]
    clean = checked.where(ok).select(
        F.col("_lid").alias("listing_id"),
        "name",
        F.col("_hid").alias("host_id"),
        *[c for c in rest if c != "name"],
    )
    rejects = checked.where(~ok).drop("_lid", "_hid")
    return clean, rejects


def host_dim(clean: DataFrame) -> DataFrame:
    """Distinct (host_id, host_name) pairs; a renamed host appears twice."""
    return clean.select("host_id", "host_name").distinct()


def listing_cells(clean: DataFrame) -> DataFrame:
    """Grid cell of each cleaned listing, with its neighbourhood."""
    return with_grid(clean, {"lat": "latitude", "long": "longitude"}).select(
        "lat", "long", "neighbourhood_group", "neighbourhood"
    )


def crime_cells(crimes: DataFrame) -> DataFrame:
    """Grid cell of each crime complaint."""
    return with_grid(crimes, {"lat": "Latitude", "long": "Longitude"}).select("lat", "long")


def location_dim(clean: DataFrame, crimes: DataFrame) -> DataFrame:
    """One row per grid cell of listings or crimes, except the all-NULL cell.

    The neighbourhood is the smallest (group, name) pair among the cell's
    listings, NULL for cells with crimes only.  ``location_id`` is a
    surrogate key: distinct and positive, fixed once the table is written.
    """
    lcells = listing_cells(clean)
    hood = lcells.groupBy("lat", "long").agg(
        F.min(F.struct("neighbourhood_group", "neighbourhood")).alias("_h")
    )
    # The all-NULL cell is dropped by testing the source coordinates, before
    # the rounding, rather than the rounded text after it.
    located_listings = clean.where(has_coordinate("latitude") | has_coordinate("longitude"))
    located_crimes = crimes.where(has_coordinate("Latitude") | has_coordinate("Longitude"))
    cells = (
        listing_cells(located_listings)
        .select("lat", "long")
        .unionByName(crime_cells(located_crimes))
        .distinct()
    )
    on = [cells["lat"].eqNullSafe(hood["lat"]), cells["long"].eqNullSafe(hood["long"])]
    named = cells.join(hood, on, "left").select(
        cells["lat"], cells["long"], F.col("_h.neighbourhood_group"), F.col("_h.neighbourhood")
    )
    return surrogate_key(named, "location_id").select(*S.LOCATION.names)


def _cell_lookup(df: DataFrame, location: DataFrame, lat, long) -> DataFrame:
    """Attach ``location_id`` by equal cell text; a NULL coordinate never matches."""
    loc = location.select(
        F.col("lat").alias("_lat"), F.col("long").alias("_long"), "location_id"
    )
    with_cell = with_grid(df, {"_clat": lat, "_clong": long})
    joined = with_cell.join(
        loc, (with_cell["_clat"] == loc["_lat"]) & (with_cell["_clong"] == loc["_long"]), "left"
    )
    return joined.drop("_clat", "_clong", "_lat", "_long")


def listing_fact(clean: DataFrame, location: DataFrame) -> DataFrame:
    """Cleaned listings with integer measures, a date and their cell's location_id."""
    typed = clean.select(
        "listing_id",
        "name",
        "host_id",
        "latitude",
        "longitude",
        "room_type",
        id_to_int("price").alias("price"),
        id_to_int("minimum_nights").alias("minimum_nights"),
        id_to_int("number_of_reviews").alias("number_of_reviews"),
        parse_date("last_review", "yyyy-M-d").alias("last_review"),
        to_number("reviews_per_month").alias("reviews_per_month"),
        id_to_int("calculated_host_listings_count").alias("calculated_host_listings_count"),
        id_to_int("availability_365").alias("availability_365"),
    )
    return _cell_lookup(typed, location, "latitude", "longitude").select(*S.LISTING.names)


def jurisdiction_dim(crimes: DataFrame) -> DataFrame:
    """Distinct (code, description) pairs; a description may carry several codes."""
    pairs = crimes.where(F.col("JURISDICTION_CODE").isNotNull()).select(
        "JURISDICTION_CODE", "JURIS_DESC"
    ).distinct()
    return pairs.select(
        id_to_int("JURISDICTION_CODE").alias("jurisdiction_id"), F.col("JURIS_DESC").alias("jdesc")
    )


def crime_type_dim(crimes: DataFrame) -> DataFrame:
    """Distinct offence code and description tuples, each with a surrogate key."""
    tuples = crimes.select("KY_CD", "OFNS_DESC", "PD_CD", "PD_DESC").distinct()
    keyed = surrogate_key(tuples, "ctype_id")
    return keyed.select(
        "ctype_id",
        id_to_int("KY_CD").alias("ky_cd"),
        F.col("OFNS_DESC").alias("ofns_desc"),
        id_to_int("PD_CD").alias("pd_cd"),
        F.col("PD_DESC").alias("pd_desc"),
    )


_CRIME_TEXT = {
    "hadevelopt": "HADEVELOPT",
    "law_cat_cd": "LAW_CAT_CD",
    "loc_of_occur_desc": "LOC_OF_OCCUR_DESC",
    "parks_nm": "PARKS_NM",
    "patrol_boro": "PATROL_BORO",
    "prem_typ_desc": "PREM_TYP_DESC",
    "station_name": "STATION_NAME",
    "susp_age_group": "SUSP_AGE_GROUP",
    "susp_race": "SUSP_RACE",
    "susp_sex": "SUSP_SEX",
    "vic_age_group": "VIC_AGE_GROUP",
    "vic_race": "VIC_RACE",
    "vic_sex": "VIC_SEX",
    "transit_district": "TRANSIT_DISTRICT",
}


def crime_fact(
    crimes: DataFrame,
    crime_type: DataFrame,
    jurisdiction: DataFrame,
    location: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Every complaint with typed IDs and its six dimension references.

    The row count equals the input's: each lookup reduces its dimension to
    one row per join key first (``lookup_first``), so no complaint fans out.
    """
    typed = crimes.select(
        id_to_int("CMPLNT_NUM").alias("crime_id"),
        id_to_int("ADDR_PCT_CD").alias("precinct"),
        id_to_int("HOUSING_PSA").alias("housing_psa"),
        F.col("CRM_ATPT_CPTD_CD").alias("completed"),
        id_to_int("KY_CD").alias("_ky"),
        id_to_int("PD_CD").alias("_pd"),
        F.col("JURIS_DESC").alias("_jdesc"),
        "Latitude",
        "Longitude",
        parse_date("CMPLNT_FR_DT", "M/d/yyyy").alias("_start"),
        parse_date("CMPLNT_TO_DT", "M/d/yyyy").alias("_end"),
        parse_date("RPT_DT", "M/d/yyyy").alias("_rpt"),
        *[F.col(raw).alias(name) for name, raw in _CRIME_TEXT.items()],
    )
    with_type = lookup_first(
        typed, crime_type, ["_ky", "_pd"], ["ky_cd", "pd_cd"], ["ofns_desc", "pd_desc"], ["ctype_id"], small=True
    )
    with_juris = lookup_first(
        with_type,
        jurisdiction.where(F.col("jurisdiction_id").isNotNull()),
        ["_jdesc"],
        ["jdesc"],
        ["jurisdiction_id"],
        ["jurisdiction_id"],
        small=True,
    )
    with_cell = _cell_lookup(with_juris, location, "Latitude", "Longitude")
    out = with_cell
    for role, col in (("start_date_id", "_start"), ("end_date_id", "_end"), ("rpt_date_id", "_rpt")):
        ids = _date_ids(calendar).withColumnRenamed("date", f"_d_{role}").withColumnRenamed("date_id", role)
        out = out.join(ids, out[col] == ids[f"_d_{role}"], "left").drop(f"_d_{role}")
    return out.select(*S.CRIME.names)


def crime_dates(crimes: DataFrame, calendar: Calendar) -> DataFrame:
    """Precinct, law category and calendar IDs of every complaint, for reports that need no other dimension."""
    out = crimes.select(
        id_to_int("ADDR_PCT_CD").alias("precinct"),
        F.col("LAW_CAT_CD").alias("law_cat_cd"),
        parse_date("CMPLNT_FR_DT", "M/d/yyyy").alias("_start"),
        parse_date("RPT_DT", "M/d/yyyy").alias("_rpt"),
    )
    for role, col in (("start_date_id", "_start"), ("rpt_date_id", "_rpt")):
        ids = _date_ids(calendar).select(F.col("date").alias(col), F.col("date_id").alias(role))
        out = out.join(ids, col, "left")
    return out.drop("_start", "_rpt")


class CityModel:
    """The eight city tables and the listing rejects, built on first use.

    Tables with surrogate keys are written when first needed, so a query
    over one table does not build the others.
    """

    def __init__(self, spark, crimes: DataFrame, listings: DataFrame, weather: DataFrame, start: str, end: str):
        self._spark = spark
        self._crimes = crimes
        self._listings = listings
        self._weather = weather
        self.calendar = calendar_dim(spark, start, end)

    @cached_property
    def _cleaned(self):
        return clean_listings(self._listings)

    @property
    def listings_clean(self) -> DataFrame:
        return self._cleaned[0]

    @property
    def listing_rejects(self) -> DataFrame:
        return self._cleaned[1]

    @cached_property
    def date(self) -> DataFrame:
        return self.calendar.table.select(*S.DATE.names)

    @cached_property
    def weather(self) -> DataFrame:
        return weather_fact(self._weather, self.calendar)

    @cached_property
    def host(self) -> DataFrame:
        return host_dim(self.listings_clean)

    @cached_property
    def location(self) -> DataFrame:
        return location_dim(self.listings_clean, self._crimes)

    @cached_property
    def listing(self) -> DataFrame:
        return listing_fact(self.listings_clean, self.location)

    @cached_property
    def jurisdiction(self) -> DataFrame:
        return jurisdiction_dim(self._crimes)

    @cached_property
    def crime_type(self) -> DataFrame:
        return crime_type_dim(self._crimes)

    @cached_property
    def crime(self) -> DataFrame:
        return crime_fact(self._crimes, self.crime_type, self.jurisdiction, self.location, self.calendar)

    @cached_property
    def crime_dates(self) -> DataFrame:
        return crime_dates(self._crimes, self.calendar)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "date": self.date,
            "weather": self.weather,
            "host": self.host,
            "location": self.location,
            "listing": self.listing,
            "jurisdiction": self.jurisdiction,
            "crime_type": self.crime_type,
            "crime": self.crime,
        }


def build_city_model(
    spark,
    crimes: DataFrame,
    listings: DataFrame,
    weather: DataFrame,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
) -> CityModel:
    """The city model over three raw inputs; tables are built as they are used."""
    return CityModel(spark, crimes, listings, weather, start, end)
