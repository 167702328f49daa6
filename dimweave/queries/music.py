"""Queries of the music star schema over the ``song_files`` and ``play_log`` tables.

``song_files`` holds one row per catalog JSON record (``file_path``,
``line_no`` and the record's fields); ``play_log`` one row per log line with
its ``file_path``.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from dimweave import spec as S
from dimweave.plans import music as M
from dimweave.operators.quality import raise_on_failure, run_checks
from dimweave.plans.jobs import LIMITED_MODEL, default_checks, rebuild_warehouse
from dimweave.queries._io import stored, table, written
from dimweave.sources.files import file_manifest
from dimweave.workspace import materialize, scratch_path

log = logging.getLogger(__name__)

# DuckDB-dialect building blocks shared by the expected-result SQL below.
_PLAYS = "SELECT * FROM play_log WHERE page = 'NextSong'"
_USER_ID = "CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END"
_FIRST_SONGS = """
    SELECT song_id, title, artist_id, year, duration FROM (
      SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn
      FROM song_files WHERE line_no = 1 AND song_id IS NOT NULL) WHERE rn = 1"""
_FIRST_ARTISTS = """
    SELECT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude FROM (
      SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn
      FROM song_files WHERE line_no = 1 AND artist_id IS NOT NULL) WHERE rn = 1"""


def _log(spark, d):
    return table(spark, d, "play_log")


def _catalog(spark, d):
    return table(spark, d, "song_files")


def song_catalog_first_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first record of every catalog file; the number of files is logged."""
    catalog = _catalog(spark, tables_dir)
    log.info("%d catalog files found", catalog.select("file_path").distinct().count())
    return M.first_records(catalog).drop("line_no")


SONG_CATALOG_FIRST_RECORDS_SQL = """
SELECT file_path, num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
       artist_name, song_id, title, duration, year
FROM song_files WHERE line_no = 1
"""


def songs_dim_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.songs_first(M.first_records(_catalog(spark, tables_dir)))


SONGS_DIM_FIRST_SQL = _FIRST_SONGS


def artists_dim_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.artists_first(M.first_records(_catalog(spark, tables_dir)))


ARTISTS_DIM_FIRST_SQL = _FIRST_ARTISTS


def songs_dim_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, "songs", M.songs_lake(_catalog(spark, tables_dir)), by=["year", "artist_id"], small=True)


SONGS_DIM_LAKE_SQL = """
SELECT song_id, title, artist_id, artist_name, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS rn
  FROM song_files WHERE song_id IS NOT NULL) WHERE rn = 1
"""


def song_catalog_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, S.STAGING_SONGS, M.stage_songs(_catalog(spark, tables_dir)))


SONG_CATALOG_STAGING_SQL = """
SELECT num_songs, artist_id, CAST(artist_latitude AS DECIMAL(18,0)) AS artist_latitude,
       CAST(artist_longitude AS DECIMAL(18,0)) AS artist_longitude, artist_location,
       artist_name, song_id, title, CAST(duration AS DECIMAL(18,0)) AS duration, year
FROM song_files
"""


def play_log_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, S.STAGING_EVENTS, M.stage_events(_log(spark, tables_dir)))


PLAY_LOG_STAGING_SQL = f"""
SELECT artist, auth, firstName AS firstname, gender, itemInSession AS iteminsession,
       lastName AS lastname, CAST(length AS DECIMAL(18,0)) AS length, level, location,
       method, page, CAST(registration AS DECIMAL(18,0)) AS registration,
       sessionId AS sessionid, song, status, ts, userAgent AS useragent, {_USER_ID} AS userid
FROM play_log
"""


def songs_dim_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.songs_append(M.stage_songs(_catalog(spark, tables_dir)))


SONGS_DIM_APPEND_SQL = """
SELECT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,0)) AS duration
FROM song_files WHERE song_id IS NOT NULL
"""


def songs_dim_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, S.SONGS_WHOLE, M.songs_distinct(M.stage_songs(_catalog(spark, tables_dir))))


SONGS_DIM_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,0)) AS duration
FROM song_files
"""


def artists_dim_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.artists_distinct(M.stage_songs(_catalog(spark, tables_dir)))


ARTISTS_DIM_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS DECIMAL(18,0)) AS latitude,
       CAST(artist_longitude AS DECIMAL(18,0)) AS longitude
FROM song_files WHERE artist_id IS NOT NULL
"""


def users_dim_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.users_upsert(_log(spark, tables_dir))


USERS_DIM_UPSERT_SQL = f"""
WITH p AS (SELECT *, {_USER_ID} AS user_id FROM play_log
           WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, file_path) AS f,
                row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC, file_path DESC) AS l
      FROM p WHERE user_id IS NOT NULL)
SELECT a.user_id, a.firstName AS first_name, a.lastName AS last_name, a.gender, b.level
FROM o a JOIN o b ON a.user_id = b.user_id AND a.f = 1 AND b.l = 1
"""


def users_dim_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, "users", M.users_latest(_log(spark, tables_dir)))


USERS_DIM_LATEST_SQL = f"""
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
  SELECT *, {_USER_ID} AS user_id,
         row_number() OVER (PARTITION BY {_USER_ID} ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
  FROM play_log WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+'))
WHERE rn = 1 AND user_id IS NOT NULL
"""


def users_dim_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.users_distinct(M.stage_events(_log(spark, tables_dir)))


USERS_DIM_DISTINCT_SQL = f"""
SELECT DISTINCT {_USER_ID} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM play_log WHERE page = 'NextSong' AND {_USER_ID} IS NOT NULL
"""

_TIME_PARTS_MONDAY = """hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day,
       weekofyear(start_time)::INTEGER AS week, month(start_time)::INTEGER AS month,
       year(start_time)::INTEGER AS year, (isodow(start_time) - 1)::INTEGER AS weekday"""


def time_dim_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.time_unique(_log(spark, tables_dir))


TIME_DIM_UNIQUE_SQL = f"""
SELECT start_time, {_TIME_PARTS_MONDAY}
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM play_log WHERE page = 'NextSong')
"""


def time_dim_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, "time", M.time_lake(_log(spark, tables_dir)), by=["year", "month"])


TIME_DIM_LAKE_SQL = f"""
SELECT start_time, {_TIME_PARTS_MONDAY}
FROM (SELECT DISTINCT epoch_ms(ts - ts % 1000) AS start_time FROM play_log WHERE page = 'NextSong')
"""


def _staged(spark, d):
    return M.stage_events(_log(spark, d)), M.stage_songs(_catalog(spark, d))


def songplays_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship fact: one row per play with first-seen catalog IDs."""
    first = M.first_records(_catalog(spark, tables_dir))
    return M.songplays_upsert(_log(spark, tables_dir), M.songs_first(first), M.artists_first(first))


SONGPLAYS_UPSERT_SQL = f"""
WITH s AS ({_FIRST_SONGS}), a AS ({_FIRST_ARTISTS}),
c AS (SELECT s.title, a.name AS artist_name, s.duration, min(s.song_id) AS song_id
      FROM s JOIN a USING (artist_id) GROUP BY 1, 2, 3),
m AS (SELECT c.*, s.artist_id FROM c JOIN s USING (song_id)),
p AS ({_PLAYS})
SELECT row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession, p.file_path)::BIGINT AS songplay_id,
       epoch_ms(p.ts) AS start_time, {_USER_ID} AS user_id, p.level, m.song_id, m.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN m ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration
"""


def songplays_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, so = _staged(spark, tables_dir)
    return M.songplays_append(ev, so)


def songplays_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, "songplays", M.songplays_lake(_log(spark, tables_dir), M.songs_lake(_catalog(spark, tables_dir))))


def songplays_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, so = _staged(spark, tables_dir)
    return M.songplays_refresh(ev, so)


_WHOLE_MATCH = """
FROM p JOIN song_files c ON p.song = c.title AND p.artist = c.artist_name
 AND CAST(p.length AS DECIMAL(18,0)) = CAST(c.duration AS DECIMAL(18,0))"""

SONGPLAYS_REFRESH_SQL = f"""
WITH p AS ({_PLAYS})
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(epoch_ms(p.ts - p.ts % 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms(p.ts - p.ts % 1000) AS start_time, {_USER_ID} AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
{_WHOLE_MATCH.replace('JOIN song_files', 'LEFT JOIN song_files')}
"""


def time_dim_per_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, so = _staged(spark, tables_dir)
    return stored(spark, S.TIME, M.time_per_play(M.songplays_refresh(ev, so)))


TIME_DIM_PER_PLAY_SQL = f"""
WITH p AS ({_PLAYS}), f AS (SELECT epoch_ms(p.ts - p.ts % 1000) AS start_time
{_WHOLE_MATCH.replace('JOIN song_files', 'LEFT JOIN song_files')})
SELECT start_time, hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day,
       weekofyear(start_time)::INTEGER AS week, month(start_time)::INTEGER AS month,
       year(start_time)::INTEGER AS year, (dayofweek(start_time))::INTEGER AS weekday
FROM f
"""


def star_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all tables of the reload model, then check them; raises naming the first failed check."""
    namespace = f"checked_{uuid.uuid4().hex[:8]}"
    rebuild_warehouse(spark, namespace, scratch_path(spark, "checked"), _log(spark, tables_dir), _catalog(spark, tables_dir))
    report = run_checks(spark, default_checks(namespace))
    raise_on_failure(report)
    return report


STAR_QUALITY_CHECKS_SQL = f"""
SELECT 'users_null_user_id' AS check_name, count(*) AS result, 0::BIGINT AS expected, count(*) = 0 AS passed
FROM ({USERS_DIM_DISTINCT_SQL}) WHERE user_id IS NULL
UNION ALL
SELECT 'songs_null_song_id', count(*), 0::BIGINT, count(*) = 0 FROM ({SONGS_DIM_DISTINCT_SQL}) WHERE song_id IS NULL
"""


def song_plays_partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the upsert fact partitioned by play year and month; read back April 2019."""
    from dimweave.sinks.files import write_fact_by_month
    from dimweave.workspace import scratch_path

    path = scratch_path(spark, "songplays-by-month")
    write_fact_by_month(songplays_upsert(spark, tables_dir), path)
    from pyspark.sql import functions as F

    return spark.read.parquet(path).where((F.col("year") == 2019) & (F.col("month") == 4))


SONG_PLAYS_PARTITIONED_EXPORT_SQL = f"""
SELECT *, year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month
FROM ({SONGPLAYS_UPSERT_SQL}) WHERE year(start_time) = 2019 AND month(start_time) = 4
"""


#: Where the catalog and the log lie below the input folder.
LOAD_PATTERNS = {"catalog": "song_data/*/*/*/*.json", "log": "log_data/*/*/*.json"}


def source_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files that a load would read, with their record counts; the number per pattern is logged."""
    records = {"catalog": _catalog(spark, tables_dir), "log": _log(spark, tables_dir)}
    found = materialize(file_manifest(records, LOAD_PATTERNS), "manifest")
    counts = dict(found.groupBy("source").count().collect())
    for source, pattern in LOAD_PATTERNS.items():
        log.info("%d files found by %s", counts.get(source, 0), pattern)
    return found


SOURCE_FILE_MANIFEST_SQL = """
SELECT 'catalog' AS source, file_path, count(*) AS records FROM song_files
WHERE regexp_full_match(file_path, 'song_data/[^/]*/[^/]*/[^/]*/[^/]*[.]json') GROUP BY 2
UNION ALL
SELECT 'log', file_path, count(*) FROM play_log
WHERE regexp_full_match(file_path, 'log_data/[^/]*/[^/]*/[^/]*[.]json') GROUP BY 2
"""


def warehouse_text_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the reload warehouse and compare every text column with its declared length."""
    work = scratch_path(spark, "warehouse")
    return rebuild_warehouse(spark, f"warehouse_{uuid.uuid4().hex[:8]}", work, _log(spark, tables_dir), _catalog(spark, tables_dir))


_LIMITED = {
    "staging_events": PLAY_LOG_STAGING_SQL,
    "staging_songs": SONG_CATALOG_STAGING_SQL,
    "songplays": SONGPLAYS_REFRESH_SQL,
    "users": USERS_DIM_DISTINCT_SQL,
    "songs": SONGS_DIM_DISTINCT_SQL,
    "artists": ARTISTS_DIM_DISTINCT_SQL,
}
WAREHOUSE_TEXT_LIMITS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, {n} AS max_bytes, max(strlen({c})) AS longest,"
    f" count(*) FILTER (strlen({c}) > {n}) AS too_long FROM ({_LIMITED[s.name]})"
    for s in LIMITED_MODEL
    for c, n in s.max_length.items()
)
