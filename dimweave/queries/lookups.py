"""Lookup-table queries over the ``event_csv`` table (the event CSV export as text)."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from dimweave.plans import lookups as L
from dimweave.plans.jobs import LOOKUP_LAYOUT, write_keyed
from dimweave.queries._io import table
from dimweave.sinks import tables as T
from dimweave.sinks.files import write_csv_quoted
from dimweave.sources.files import csv_lines, scan_csv_folder
from dimweave.workspace import scratch_path

log = logging.getLogger(__name__)


def _events(spark, d):
    return L.consolidate_events(table(spark, d, "event_csv"))


def _clustered(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Store a lookup table clustered on its key, as the load of all three does, and read it back."""
    _, buckets, order = LOOKUP_LAYOUT[name]
    namespace = f"{name}_{uuid.uuid4().hex[:8]}"
    root = T.create_namespace(spark, namespace, scratch_path(spark, "lookups"))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_keyed(spark, f"{namespace}.{name}", rows, f"{root}/{name}", buckets, order, count)
    return spark.table(f"{namespace}.{name}")


def consolidate_event_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All events as one quoted CSV file, read back; its line count is logged."""
    events = L.consolidate_events(table(spark, tables_dir, "event_csv"), keep_order=False)
    path = scratch_path(spark, "event-datafile")
    write_csv_quoted(events, path)
    lines, multiline = csv_lines(spark, path)
    log.info("%d lines in the event file, header included", lines)
    return scan_csv_folder(spark, path, path_column=None, empty_as_null=False, multiline=multiline)


CONSOLIDATE_EVENT_CSV_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM event_csv WHERE artist IS NOT NULL AND artist <> ''
"""


def session_item_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clustered(spark, "session_item", L.session_item_table(_events(spark, tables_dir)))


# Last row per key in arrival order; rows equal in the order and key are repeats.
_EVENTS = "SELECT *, TRY_CAST(ts AS BIGINT) AS _ts FROM event_csv WHERE artist IS NOT NULL AND artist <> ''"

SESSION_ITEM_TABLE_SQL = f"""
SELECT sessionId, itemInSession, artist, song, TRY_CAST(length AS FLOAT) AS length FROM (
  SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession
                               ORDER BY file_name DESC, _ts DESC NULLS LAST, artist DESC, song DESC, length DESC) AS rn
  FROM ({_EVENTS})) WHERE rn = 1
"""


def user_session_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clustered(spark, "user_session", L.user_session_table(_events(spark, tables_dir)))


USER_SESSION_TABLE_SQL = f"""
SELECT userId, sessionId, itemInSession, artist, song, firstName, lastName,
       (row_number() OVER (PARTITION BY userId, sessionId ORDER BY itemInSession))::INTEGER AS position
FROM (SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession
                                   ORDER BY file_name DESC, _ts DESC NULLS LAST, artist DESC, song DESC, firstName DESC, lastName DESC) AS rn
      FROM ({_EVENTS})) WHERE rn = 1
"""


def song_listener_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clustered(spark, "song", L.song_listener_table(_events(spark, tables_dir)))


SONG_LISTENER_TABLE_SQL = f"""
SELECT song, userId, firstName, lastName FROM (
  SELECT *, row_number() OVER (PARTITION BY song, userId
                               ORDER BY file_name DESC, _ts DESC NULLS LAST, firstName DESC, lastName DESC) AS rn
  FROM ({_EVENTS})) WHERE rn = 1
"""


def song_at_session_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The song at the session and item of the first consolidated event."""
    events = _events(spark, tables_dir)
    return L.song_at_session_item(L.session_item_table(events), L.first_session_item(events))


SONG_AT_SESSION_ITEM_SQL = f"""
WITH t AS ({SESSION_ITEM_TABLE_SQL}),
k AS (SELECT sessionId, itemInSession FROM ({_EVENTS})
      ORDER BY file_name NULLS FIRST, _ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST LIMIT 1)
SELECT artist, song, length FROM t JOIN k USING (sessionId, itemInSession)
"""


def session_playlist(spark: SparkSession, tables_dir: str, user: str = "8") -> DataFrame:
    """The playlist of the given user's busiest session."""
    events = _events(spark, tables_dir)
    return L.session_playlist(L.user_session_table(events), L.busiest_session(events, user))


SESSION_PLAYLIST_SQL = f"""
WITH t AS ({USER_SESSION_TABLE_SQL}),
k AS (SELECT userId, sessionId FROM ({_EVENTS}) WHERE userId = '8'
      GROUP BY 1, 2 ORDER BY count(*) DESC, sessionId LIMIT 1)
SELECT artist, song, itemInSession, firstName, lastName, position FROM t JOIN k USING (userId, sessionId)
"""


def song_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listener of the most played consolidated song."""
    events = _events(spark, tables_dir)
    return L.song_listeners(L.song_listener_table(events), L.most_played_song(events))


SONG_LISTENERS_SQL = f"""
WITH t AS ({SONG_LISTENER_TABLE_SQL}),
k AS (SELECT song FROM ({_EVENTS}) GROUP BY 1 ORDER BY count(*) DESC, song NULLS FIRST LIMIT 1)
SELECT song, userId, firstName, lastName FROM t JOIN k USING (song)
"""
