"""Table specs: one declaration drives schemas, DDL, conforming and checks.

A :class:`TableSpec` names a table's columns and types, its key, the columns
declared NOT NULL and its foreign keys.  Loads conform a DataFrame to the
spec, resets create tables from it, and the quality checks read their rules
from it, so a model is declared once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def data_type(text: str) -> T.DataType:
    """Spark type from a short type name such as ``int`` or ``decimal(18,0)``."""
    text = text.strip().lower()
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", text)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[text]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple  # ((name, spark type string), ...)
    key: tuple = ()
    not_null: tuple = ()
    references: tuple = ()  # ((column, parent table, parent column), ...)
    partition_by: tuple = ()
    max_length: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, data_type(t), True) for c, t in self.columns])

    def with_text_limit(self, limit: int, **own: int) -> TableSpec:
        """This spec with at most ``limit`` bytes in each text column; ``own`` names columns with another limit."""
        lengths = {c: own.get(c, limit) for c, t in self.columns if t == "string"}
        return replace(self, max_length=lengths)

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the spec's columns by name, cast to the spec's types.

        A column missing from ``df`` is filled with NULL, as a database fills
        an omitted column with its default.
        """
        have = set(df.columns)
        return df.select(
            *[
                (F.col(c) if c in have else F.lit(None)).cast(t).alias(c)
                for c, t in self.columns
            ]
        )


def spec(name, columns: str, key=(), not_null=(), references=(), partition_by=(), max_length=None):
    cols = []
    for part in re.split(r",(?![^()]*\))", columns):
        n, t = part.strip().split(None, 1)
        cols.append((n, t.strip()))
    return TableSpec(
        name,
        tuple(cols),
        tuple(key),
        tuple(not_null),
        tuple(references),
        tuple(partition_by),
        dict(max_length or {}),
    )


# Raw inputs -----------------------------------------------------------------

SONG_FILE = spec(
    "song_file",
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, "
    "duration double, year int",
)

PLAY_LOG = spec(
    "play_log",
    "artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId int, song string, status int, "
    "ts bigint, userAgent string, userId string",
)

EVENT_CSV_FIELDS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userId",
)

# Staging tables (whole-unit numerics, lower-case names) --------------------

STAGING_EVENTS = spec(
    "staging_events",
    "artist string, auth string, firstname string, gender string, iteminsession int, "
    "lastname string, length decimal(18,0), level string, location string, "
    "method string, page string, registration decimal(18,0), sessionid int, "
    "song string, status int, ts bigint, useragent string, userid int",
)

STAGING_SONGS = spec(
    "staging_songs",
    "num_songs int, artist_id string, artist_latitude decimal(18,0), "
    "artist_longitude decimal(18,0), artist_location string, artist_name string, "
    "song_id string, title string, duration decimal(18,0), year int",
)

# Music star schema -----------------------------------------------------------

SONGPLAYS = spec(
    "songplays",
    "songplay_id bigint, start_time timestamp_ntz, user_id int, level string, "
    "song_id string, artist_id string, session_id int, location string, user_agent string",
    key=("songplay_id",),
    not_null=("start_time",),
)
SONGPLAYS_HASHED = spec(
    "songplays",
    "songplay_id string, start_time timestamp_ntz, user_id int, level string, "
    "song_id string, artist_id string, session_id int, location string, user_agent string",
    key=("songplay_id",),
    not_null=("start_time",),
)
USERS = spec(
    "users",
    "user_id int, first_name string, last_name string, gender string, level string",
    key=("user_id",),
)
SONGS = spec(
    "songs",
    "song_id string, title string, artist_id string, year int, duration double",
    key=("song_id",),
)
SONGS_LAKE = spec(
    "songs",
    "song_id string, title string, artist_id string, artist_name string, year int, duration double",
    key=("song_id",),
    partition_by=("year", "artist_id"),
)
SONGS_WHOLE = spec(
    "songs",
    "song_id string, title string, artist_id string, year int, duration decimal(18,0)",
    key=("song_id",),
)
ARTISTS = spec(
    "artists",
    "artist_id string, name string, location string, latitude double, longitude double",
    key=("artist_id",),
)
ARTISTS_WHOLE = spec(
    "artists",
    "artist_id string, name string, location string, latitude decimal(18,0), longitude decimal(18,0)",
    key=("artist_id",),
)
TIME = spec(
    "time",
    "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int",
    key=("start_time",),
)
TIME_LAKE = spec(
    "time",
    "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int",
    key=("start_time",),
    partition_by=("year", "month"),
)

# Query-first lookup tables ---------------------------------------------------

EVENT_DATAFILE = spec(
    "event_datafile",
    "artist string, firstName string, gender string, itemInSession string, "
    "lastName string, length string, level string, location string, "
    "sessionId string, song string, userId string",
)
SESSION_ITEM = spec(
    "session_item",
    "sessionId string, itemInSession string, artist string, song string, length float",
    key=("sessionId", "itemInSession"),
)
USER_SESSION = spec(
    "user_session",
    "userId string, sessionId string, itemInSession string, artist string, song string, "
    "firstName string, lastName string, position int",
    key=("userId", "sessionId", "itemInSession"),
)
SONG_LISTENER = spec(
    "song",
    "song string, userId string, firstName string, lastName string",
    key=("song", "userId"),
)

# City model ------------------------------------------------------------------

CRIME_RAW_FIELDS = (
    "CMPLNT_NUM", "CMPLNT_FR_DT", "CMPLNT_TO_DT", "RPT_DT", "ADDR_PCT_CD", "KY_CD",
    "OFNS_DESC", "PD_CD", "PD_DESC", "CRM_ATPT_CPTD_CD", "LAW_CAT_CD",
    "LOC_OF_OCCUR_DESC", "PREM_TYP_DESC", "JURIS_DESC", "JURISDICTION_CODE",
    "PARKS_NM", "HADEVELOPT", "HOUSING_PSA", "PATROL_BORO", "STATION_NAME",
    "TRANSIT_DISTRICT", "SUSP_AGE_GROUP", "SUSP_RACE", "SUSP_SEX", "VIC_AGE_GROUP",
    "VIC_RACE", "VIC_SEX", "Latitude", "Longitude",
)
LISTING_RAW_FIELDS = (
    "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood",
    "latitude", "longitude", "room_type", "price", "minimum_nights",
    "number_of_reviews", "last_review", "reviews_per_month",
    "calculated_host_listings_count", "availability_365",
)

DATE = spec(
    "date",
    "date_id bigint, year int, month int, day int",
    key=("date_id",),
    not_null=("year", "month", "day"),
)
WEATHER = spec(
    "weather",
    "date_id bigint, max_temp int, min_temp int, avg_temp int, precipitation double, "
    "snowfall double, snowdepth double",
    key=("date_id",),
    not_null=("max_temp", "min_temp", "avg_temp", "precipitation", "snowfall", "snowdepth"),
    references=(("date_id", "date", "date_id"),),
)
HOST = spec("host", "host_id int, host_name string", key=("host_id",))
LOCATION = spec(
    "location",
    "location_id bigint, neighbourhood_group string, neighbourhood string, long string, lat string",
    key=("location_id",),
    not_null=("lat", "long"),
)
LISTING = spec(
    "listing",
    "listing_id int, name string, host_id int, location_id bigint, room_type string, "
    "price int, minimum_nights int, number_of_reviews int, last_review date, "
    "reviews_per_month double, calculated_host_listings_count int, availability_365 int",
    key=("listing_id",),
    not_null=("host_id", "location_id"),
    references=(("host_id", "host", "host_id"), ("location_id", "location", "location_id")),
)
JURISDICTION = spec(
    "jurisdiction",
    "jurisdiction_id int, jdesc string",
    key=("jurisdiction_id",),
    not_null=("jdesc",),
)
CRIME_TYPE = spec(
    "crime_type",
    "ctype_id bigint, ky_cd int, ofns_desc string, pd_cd int, pd_desc string",
    key=("ctype_id",),
    not_null=("ky_cd",),
)
CRIME = spec(
    "crime",
    "crime_id int, precinct int, location_id bigint, start_date_id bigint, "
    "end_date_id bigint, completed string, hadevelopt string, housing_psa int, "
    "jurisdiction_id int, law_cat_cd string, loc_of_occur_desc string, parks_nm string, "
    "patrol_boro string, ctype_id bigint, prem_typ_desc string, rpt_date_id bigint, "
    "station_name string, susp_age_group string, susp_race string, susp_sex string, "
    "vic_age_group string, vic_race string, vic_sex string, transit_district string",
    key=("crime_id",),
    not_null=("precinct", "start_date_id", "completed", "law_cat_cd", "rpt_date_id"),
    references=(
        ("location_id", "location", "location_id"),
        ("start_date_id", "date", "date_id"),
        ("end_date_id", "date", "date_id"),
        ("rpt_date_id", "date", "date_id"),
        ("jurisdiction_id", "jurisdiction", "jurisdiction_id"),
        ("ctype_id", "crime_type", "ctype_id"),
    ),
)

PRECINCT_DAYS = spec(
    "precinct_days",
    "precinct int, day date, crimes bigint, last_7_days bigint, previous_7_days bigint",
    key=("precinct", "day"),
)

CITY_MODEL = (DATE, WEATHER, HOST, LOCATION, LISTING, JURISDICTION, CRIME_TYPE, CRIME)
STAR_UPSERT = (SONGS, ARTISTS, TIME, USERS, SONGPLAYS)
