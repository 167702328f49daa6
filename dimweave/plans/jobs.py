"""End-to-end jobs: each reads raw files, builds a model and writes it.

* :func:`run_upsert` - the star schema with conflict handling (catalog first,
  then logs; first-seen songs and artists, latest user level, serial play IDs
  continuing across runs).
* :func:`run_append` - stage both sources, then append fact and dimensions.
* :func:`run_lake` - five Parquet datasets, two of them partitioned.
* :func:`run_refresh` - stage, delete-and-reload, then data checks that stop
  the run on a mismatch.
* :func:`run_lookups` - the consolidated event file and three keyed tables.
* :func:`run_city` - land, profile, clean, build and check the city model.

Every job returns a small DataFrame of ``table_name, rows``.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave import spec as S
from dimweave.functions import digits_to_int
from dimweave.operators import profile as P
from dimweave.operators import quality as Q
from dimweave.operators.merge import new_keys, upsert_columns, upsert_keyed
from dimweave.plans import city as C
from dimweave.plans import lookups as L
from dimweave.plans import music as M
from dimweave.sinks import tables as T
from dimweave.sinks.files import land_parquet, new_version, write_csv_quoted, write_parquet, write_partitioned
from dimweave.sinks.folders import write_small_partitions
from dimweave.sources import files as src
from dimweave.workspace import materialize

log = logging.getLogger(__name__)


def _max_or_zero(df: DataFrame, column: str) -> int:
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


# Star schema with conflict handling -----------------------------------------------


def reset_star(spark: SparkSession, namespace: str, root: str) -> None:
    """Drop and create the namespace and the five upsert-model tables."""
    T.reset_namespace(spark, namespace, root)
    T.reset_tables(spark, namespace, S.STAR_UPSERT)


def run_upsert(spark: SparkSession, songs_root: str, logs_root: str, namespace: str) -> DataFrame:
    """Load the catalog, then the logs, into an existing upsert-model namespace.

    Songs and artists keep the stored row of a known ID (first seen wins);
    the time table gains unseen instants; users keep their first identity
    and take the latest level; plays are appended with IDs continuing after
    the stored maximum, so a rerun appends them again.
    """
    t = {n: f"{namespace}.{n}" for n in ("songs", "artists", "time", "users", "songplays")}
    # Files are opened and parsed once; every table is then built from the written records.
    catalog = materialize(src.first_record_per_file(spark, songs_root, S.SONG_FILE.schema), "catalog")

    songs_batch = catalog.where(F.col("song_id").isNotNull()).select(*S.SONGS.names, "file_path")
    # Only rows with new keys are written; stored rows stay where they are.
    T.append(spark, t["songs"], new_keys(spark.table(t["songs"]), songs_batch, "song_id", "file_path"))
    artists_batch = catalog.where(F.col("artist_id").isNotNull()).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
        "file_path",
    )
    T.append(spark, t["artists"], new_keys(spark.table(t["artists"]), artists_batch, "artist_id", "file_path"))

    logs = materialize(src.scan_json_tree(spark, logs_root, S.PLAY_LOG.schema), "play-log")
    times = M.time_unique(logs)
    T.append(spark, t["time"], new_keys(spark.table(t["time"]), times, "start_time", "start_time"))

    users_batch = M.user_plays(logs).select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *M.PLAY_ORDER,
    )
    T.replace_table(
        spark,
        t["users"],
        upsert_columns(spark.table(t["users"]), users_batch, "user_id", ["level"], M.PLAY_ORDER),
    )

    start = _max_or_zero(spark.table(t["songplays"]), "songplay_id") + 1
    fact = M.songplays_upsert(logs, spark.table(t["songs"]), spark.table(t["artists"]), start=start)
    T.append(spark, t["songplays"], fact)
    return T.row_counts(spark, {n: t[n] for n in ("songs", "artists", "time", "users", "songplays")})


# Warehouse-style staged append ---------------------------------------------------------

STAGING_RULES = {
    "userid": lambda c: digits_to_int(c),
    "length": lambda c: c.try_cast("decimal(18,0)"),
    "registration": lambda c: c.try_cast("decimal(18,0)"),
    "artist_latitude": lambda c: c.try_cast("decimal(18,0)"),
    "artist_longitude": lambda c: c.try_cast("decimal(18,0)"),
    "duration": lambda c: c.try_cast("decimal(18,0)"),
}

APPEND_MODEL = (
    S.STAGING_EVENTS,
    S.STAGING_SONGS,
    S.spec("songplays", ", ".join(f"{n} {t}" for n, t in S.SONGPLAYS.columns)),
    S.USERS,
    S.SONGS_WHOLE,
    S.ARTISTS_WHOLE,
    S.TIME,
)


def reset_append(spark: SparkSession, namespace: str, root: str) -> None:
    """Drop and create the staging and model tables of the append model."""
    T.reset_namespace(spark, namespace, root)
    T.reset_tables(spark, namespace, APPEND_MODEL)


def stage_sources(spark: SparkSession, events_path: str, songs_path: str, namespace: str) -> None:
    """Replace both staging tables with the records under the given paths."""
    events = src.stage_json_auto(spark, events_path, S.STAGING_EVENTS, STAGING_RULES)
    songs = src.stage_json_auto(spark, songs_path, S.STAGING_SONGS, STAGING_RULES, small_files=True)
    T.replace_table(spark, f"{namespace}.staging_events", events)
    T.replace_table(spark, f"{namespace}.staging_songs", songs)


def run_append(spark: SparkSession, songs_root: str, logs_root: str, namespace: str) -> DataFrame:
    """Stage both sources, then append the fact and four dimensions by query.

    Play IDs continue after the stored maximum.
    """
    stage_sources(spark, logs_root, songs_root, namespace)
    ev = spark.table(f"{namespace}.staging_events")
    so = spark.table(f"{namespace}.staging_songs")
    start = _max_or_zero(spark.table(f"{namespace}.songplays"), "songplay_id") + 1
    fact = M.songplays_append(ev, so, start)
    T.append(spark, f"{namespace}.songplays", fact)
    T.append(spark, f"{namespace}.users", M.users_distinct(ev))
    T.append(spark, f"{namespace}.songs", M.songs_append(so))
    T.append(spark, f"{namespace}.artists", M.artists_distinct(so))
    T.append(spark, f"{namespace}.time", M.time_per_play(fact))
    names = ("staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time")
    return T.row_counts(spark, {n: f"{namespace}.{n}" for n in names})


# Data lake export --------------------------------------------------------------------


def run_lake(spark: SparkSession, input_root: str, output_root: str) -> DataFrame:
    """Write songs, artists, users, time and songplays as Parquet under ``output_root``.

    Each run writes a new version of every dataset (``<root>/<name>/v-...``;
    :func:`dimweave.sinks.files.latest_version` finds the newest), so a rerun
    replaces what readers see without deleting earlier files.  Songs are
    partitioned by year and artist, time by year and month.  Plays are
    matched against the songs that this run built.
    """
    # Files are opened and parsed once; every dataset is then built from the written records.
    catalog = materialize(src.scan_json_numbered(spark, f"{input_root.rstrip('/')}/song_data", S.SONG_FILE.schema), "catalog")
    logs = materialize(src.scan_json_tree(spark, f"{input_root.rstrip('/')}/log_data", S.PLAY_LOG.schema), "play-log")
    out = {n: new_version(f"{output_root.rstrip('/')}/{n}") for n in ("songs", "artists", "users", "time", "songplays")}
    # Songs are built once, for their folders and for the plays that are matched against them.
    songs = materialize(M.songs_lake(catalog), "songs")
    write_small_partitions(songs, out["songs"], ["year", "artist_id"])
    write_parquet(M.artists_lake(catalog), out["artists"])
    write_parquet(M.users_latest(logs), out["users"])
    write_partitioned(M.time_lake(logs), out["time"], ["year", "month"])
    write_parquet(M.songplays_lake(logs, songs), out["songplays"])
    counts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n, p in out.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


# Scheduled refresh with checks ---------------------------------------------------------

REFRESH_MODEL = (
    S.STAGING_EVENTS,
    S.STAGING_SONGS,
    S.SONGPLAYS_HASHED,
    S.USERS,
    S.SONGS_WHOLE,
    S.ARTISTS_WHOLE,
    S.TIME,
)


def default_checks(namespace: str) -> list[Q.Check]:
    """No NULL user IDs in users, no NULL song IDs in songs."""
    return [
        Q.Check("users_null_user_id", f"SELECT count(*) FROM {namespace}.users WHERE user_id IS NULL", 0),
        Q.Check("songs_null_song_id", f"SELECT count(*) FROM {namespace}.songs WHERE song_id IS NULL", 0),
    ]


def fill_template(template: str, logical_time) -> str:
    """Fill ``{year}``, ``{month}``, ``{day}`` and ``{date}`` from a run's logical date."""
    return template.format(
        year=f"{logical_time.year:04d}",
        month=f"{logical_time.month:02d}",
        day=f"{logical_time.day:02d}",
        date=logical_time.strftime("%Y-%m-%d"),
    )


def stage_templated(
    spark: SparkSession, table: str, path_template: str, logical_time, spec, paths: list[str] | None = None
) -> None:
    """Empty a staging table and fill it from the path the run's logical time names.

    Records are matched to columns by key, or by ``paths`` (one JSON path per
    column) when given.
    """
    path = fill_template(path_template, logical_time)
    if paths is None:
        staged = src.stage_json_auto(spark, path, spec, STAGING_RULES)
    else:
        lines = spark.read.option("recursiveFileLookup", True).text(path)
        staged = src.stage_json_paths(lines.where(F.trim("value") != ""), paths, spec, STAGING_RULES)
    T.replace_table(spark, table, staged)


def run_refresh(
    spark: SparkSession,
    events_template: str,
    songs_template: str,
    namespace: str,
    logical_time=None,
    checks: list[Q.Check] | None = None,
) -> DataFrame:
    """Stage, empty and reload the fact, then the dimensions, then run the checks.

    Raises ``ValueError`` naming the first failed check, after every table
    is loaded.
    """
    import datetime as dt

    when = logical_time or dt.date.today()
    stage_sources(spark, fill_template(events_template, when), fill_template(songs_template, when), namespace)
    ev = spark.table(f"{namespace}.staging_events")
    so = spark.table(f"{namespace}.staging_songs")
    T.truncate_insert(spark, f"{namespace}.songplays", M.songplays_refresh(ev, so))
    T.truncate_insert(spark, f"{namespace}.users", M.users_distinct(ev))
    T.truncate_insert(spark, f"{namespace}.songs", M.songs_distinct(so))
    T.truncate_insert(spark, f"{namespace}.artists", M.artists_distinct(so))
    T.truncate_insert(spark, f"{namespace}.time", M.time_per_play(spark.table(f"{namespace}.songplays")))
    report = Q.run_checks(spark, checks if checks is not None else default_checks(namespace))
    Q.raise_on_failure(report)
    names = ("songplays", "users", "songs", "artists", "time")
    return T.row_counts(spark, {n: f"{namespace}.{n}" for n in names})


#: The reload model with the lengths its text columns are declared to hold, in bytes.
LIMITED_MODEL = tuple(s.with_text_limit(256, songplay_id=32) for s in REFRESH_MODEL)


def rebuild_warehouse(spark: SparkSession, namespace: str, root: str, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reload the whole warehouse into an emptied namespace; returns the lengths of its texts.

    ``log`` and ``catalog`` hold the raw records. The report lists every text column
    beside its declared length; :func:`dimweave.operators.quality.raise_on_long_text`
    fails a run whose report shows a value over its limit.
    """
    T.reset_namespace(spark, namespace, root)
    with T.selected_namespace(spark, namespace):
        for s in LIMITED_MODEL:
            T.create_table(spark, namespace, s)
        T.replace_table(spark, "staging_events", M.stage_events(log))
        T.replace_table(spark, "staging_songs", M.stage_songs(catalog))
        events, songs = spark.table("staging_events"), spark.table("staging_songs")
        T.replace_table(spark, "songplays", M.songplays_refresh(events, songs))
        T.replace_table(spark, "users", M.users_distinct(events))
        T.replace_table(spark, "songs", M.songs_distinct(songs))
        T.replace_table(spark, "artists", M.artists_distinct(songs))
        T.replace_table(spark, "time", M.time_per_play(spark.table("songplays")))
        reports = [Q.text_lengths(spark.table(s.name), s) for s in LIMITED_MODEL if s.max_length]
        return materialize(reduce(DataFrame.unionByName, reports), "text-lengths")


# Query-first lookup tables ---------------------------------------------------------------

LOOKUP_LAYOUT = {
    "session_item": (S.SESSION_ITEM, ["sessionId"], ["sessionId", "itemInSession"]),
    "user_session": (S.USER_SESSION, ["userId", "sessionId"], ["userId", "sessionId", "itemInSession"]),
    "song": (S.SONG_LISTENER, ["song"], ["song", "userId"]),
}


@dataclass
class LookupResult:
    counts: DataFrame
    datafile_lines: int
    answers: dict = field(default_factory=dict)


def write_keyed(spark: SparkSession, table: str, df: DataFrame, location: str, buckets: list[str], order: list[str], n: int) -> None:
    """Write a new table clustered into ``n`` buckets and sorted inside, so that a lookup by key reads one bucket."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    (
        df.repartition(n, *buckets)
        .write.mode("errorifexists")
        .option("path", location)
        .bucketBy(n, *buckets)
        .sortBy(*order)
        .saveAsTable(table)
    )


def run_lookups(
    spark: SparkSession, csv_root: str, namespace: str, root: str, buckets: int | None = None
) -> LookupResult:
    """Consolidate the event CSVs and write the three keyed tables.

    The tables are bucketed on their partition key and sorted on the full
    key, so a lookup by key reads one bucket.  A rerun merges the new rows
    into the stored tables, later rows replacing equal keys.
    """
    import uuid

    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    raw = src.scan_csv_folder(spark, csv_root, path_column="file_name", empty_as_null=False)
    # The files are parsed once, by many tasks; the one that writes the event file reads little.
    events = materialize(L.consolidate_events(raw), "events")
    datafile = f"{root.rstrip('/')}/event_datafile-{uuid.uuid4().hex[:8]}"
    write_csv_quoted(events.select(*S.EVENT_DATAFILE.names), datafile)
    lines, multiline = src.csv_lines(spark, datafile)
    if not spark.catalog.databaseExists(namespace):
        spark.sql(f"CREATE DATABASE `{namespace}` LOCATION '{root.rstrip('/')}/{namespace}'")
    built = {
        "session_item": L.session_item_table(events),
        "user_session": L.user_session_table(events),
        "song": L.song_listener_table(events),
    }
    for name, (spec, bucket_cols, order) in LOOKUP_LAYOUT.items():
        table = f"{namespace}.{name}"
        rows = built[name]
        if spark.catalog.tableExists(table):
            key = list(spec.key)
            rows = upsert_keyed(spark.table(table), rows.withColumn("_later", F.lit(1)), key, ["_later"])
            if name == "user_session":
                rows = L.user_session_table(
                    rows.withColumn("file_name", F.lit("")).withColumn("_ts", F.lit(0))
                )
        location = f"{root.rstrip('/')}/{namespace}/{name}-{uuid.uuid4().hex[:8]}"
        staged = f"{table}__next"
        write_keyed(spark, staged, rows.select(*spec.names), location, bucket_cols, order, n)
        # Switch only once the new version is complete; dropping an external
        # table keeps its files.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
    counts = src.scan_csv_folder(spark, datafile, path_column=None, empty_as_null=False, multiline=multiline)
    result = T.row_counts(spark, {n_: f"{namespace}.{n_}" for n_ in LOOKUP_LAYOUT}).unionByName(
        counts.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("event_datafile").alias("table_name"), "rows")
    )
    answers = {
        "song_at_session_item": L.song_at_session_item(spark.table(f"{namespace}.session_item"), L.first_session_item(events)),
        "session_playlist": L.session_playlist(spark.table(f"{namespace}.user_session"), L.busiest_session(events, "8")),
        "song_listeners": L.song_listeners(spark.table(f"{namespace}.song"), L.most_played_song(events)),
    }
    return LookupResult(result, lines, answers)


# City model ------------------------------------------------------------------------------


@dataclass
class CityLoad:
    counts: DataFrame
    profiles: dict
    checks: dict
    timings: dict


def land_city_csvs(spark: SparkSession, crime_csv: str, listings_csv: str, weather_csv: str, root: str) -> dict[str, str]:
    """Land the three CSVs as Parquet: crimes in 10 parts, weather headers without underscores.

    Each landing is a new version folder under ``root/landed/<name>``.
    """
    out = {n: new_version(f"{root.rstrip('/')}/landed/{n}") for n in ("crime_complaints", "rental_listings", "weather_daily")}
    started = time.perf_counter()
    land_parquet(src.scan_csv(spark, crime_csv), out["crime_complaints"], parts=10)
    log.info("crime landing took %.3f s", time.perf_counter() - started)
    write_parquet(src.scan_csv(spark, listings_csv, multiline=True), out["rental_listings"])
    write_parquet(C.normalize_headers(src.scan_csv(spark, weather_csv)), out["weather_daily"])
    return out


def run_city(
    spark: SparkSession,
    crime_csv: str,
    listings_csv: str,
    weather_csv: str,
    root: str,
    namespace: str = "city",
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
    strict: bool = False,
) -> CityLoad:
    """Land, profile, clean, build and check the eight city tables, then replace the old ones.

    Profiles and checks are written under ``root/reports``.  Violations are
    logged; with ``strict`` they raise ``ValueError`` and the old tables stay.

    Tables go to ``namespace`` (external Parquet under ``root``) or, with
    ``jdbc_url``, are appended to same-named database tables by column name.
    Dimensions are written and read back before the facts that refer to
    them, so the facts join against the stored keys.
    """
    timings = {}
    landed = land_city_csvs(spark, crime_csv, listings_csv, weather_csv, root)
    crimes = spark.read.parquet(landed["crime_complaints"])
    listings = spark.read.parquet(landed["rental_listings"])
    weather = spark.read.parquet(landed["weather_daily"])
    raw = {"crime_complaints": crimes, "rental_listings": listings, "weather_daily": weather}

    def written(name, report):
        path = new_version(f"{root.rstrip('/')}/reports/{name}")
        write_parquet(report, path)
        return spark.read.parquet(path)

    profiles = {
        "shape": written("shape", P.profile_shape(raw)),
        "duplicates": written("duplicates", P.profile_duplicates(raw)),
        "nulls": written("nulls", P.profile_nulls(raw)),
    }
    clean, rejects = C.clean_listings(listings)
    write_parquet(rejects, new_version(f"{root.rstrip('/')}/quarantine/rental_listings"))
    cal = C.calendar_dim(spark)

    if jdbc_url is None:
        T.create_namespace(spark, namespace, root)
        staged = {s.name: f"{s.name}__next" for s in S.CITY_MODEL}
        for s in S.CITY_MODEL:
            T.create_table(spark, namespace, s, staged[s.name])

        def put(name, df):
            T.append(spark, f"{namespace}.{staged[name]}", df)

        def get(name):
            return spark.table(f"{namespace}.{staged[name]}")
    else:
        props = jdbc_properties or {}

        def put(name, df):
            spec = {s.name: s for s in S.CITY_MODEL}[name]
            spec.conform(df).write.jdbc(jdbc_url, name, mode="append", properties=props)

        def get(name):
            return src.scan_jdbc_table(spark, jdbc_url, name, props)

    put("date", cal.table.select(*S.DATE.names))
    put("weather", C.weather_fact(weather, cal))
    put("host", C.host_dim(clean))
    put("location", C.location_dim(clean, crimes))
    location = get("location")
    put("listing", C.listing_fact(clean, location))
    put("jurisdiction", C.jurisdiction_dim(crimes))
    put("crime_type", C.crime_type_dim(crimes))
    started = time.perf_counter()
    put("crime", C.crime_fact(crimes, get("crime_type"), get("jurisdiction"), location, cal))
    timings["crime_fact"] = time.perf_counter() - started
    log.info("crime fact build and write took %.3f s", timings["crime_fact"])

    tables = {s.name: get(s.name) for s in S.CITY_MODEL}
    checks = {
        "reconcile": Q.reconcile_counts(
            {
                "crime": (crimes, tables["crime"]),
                "listing": (clean, tables["listing"]),
                "weather": (weather, tables["weather"]),
            }
        ),
        "not_null": Q.not_null_violations({s.name: (tables[s.name], list(s.not_null)) for s in S.CITY_MODEL}),
        "keys": Q.primary_key_report({s.name: (tables[s.name], list(s.key)) for s in S.CITY_MODEL}),
        "references": Q.foreign_key_report(
            [
                (f"{s.name}.{c}", tables[s.name], c, tables[p], pc)
                for s in S.CITY_MODEL
                for c, p, pc in s.references
            ]
        ),
    }
    checks = {name: written(name, report) for name, report in checks.items()}
    violated = {"not_null": "violations > 0", "keys": "repeated_keys > 0 OR null_keys > 0", "references": "orphans > 0"}
    failed = [f"{name}: {row.asDict()}" for name, rule in violated.items() for row in checks[name].where(rule).collect()]
    for line in failed:
        log.warning("city model check failed, %s", line)
    if failed and strict:
        raise ValueError(f"city model checks failed: {'; '.join(failed)}")
    if jdbc_url is None:
        T.switch_tables(spark, namespace, staged)
        tables = {s.name: spark.table(f"{namespace}.{s.name}") for s in S.CITY_MODEL}
    counts = reduce(
        lambda a, b: a.unionByName(b),
        [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, t in tables.items()],
    )
    return CityLoad(counts, profiles, checks, timings)
