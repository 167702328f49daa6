"""Query-first lookup tables of listening sessions.

Raw event CSV exports are merged into one eleven-column event file, and
three key-unique tables are derived from it, each shaped for one question:

* ``session_item`` - key (sessionId, itemInSession): which song was heard
  at a given position of a session?
* ``user_session`` - key ((userId, sessionId), itemInSession): the songs of
  one user's session in item order, with the user's name.
* ``song`` - key (song, userId): every user who played a song, once.

Rows arrive in (file_name, ts) order and a later row replaces an earlier one
with the same key, as inserts into a keyed store do.  That order is an
explicit column here, so "last wins" is a per-key ``max`` that aggregates
partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimweave import spec as S
from dimweave.operators.merge import upsert_keyed
from dimweave.operators.ordering import last_per_key

# Positions of the kept fields in the raw export, and their names.
KEPT_POSITIONS = (0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16)
ARRIVAL = ["file_name", "_ts"]


def project_positions(df: DataFrame, positions, names) -> DataFrame:
    """Select columns by position and name them."""
    cols = df.columns
    return df.select(*[F.col(f"`{cols[i]}`").alias(n) for i, n in zip(positions, names)])


def consolidate_events(raw: DataFrame, keep_order: bool = True) -> DataFrame:
    """Merged events: the eleven kept fields of rows that have an artist.

    ``raw`` holds the export's fields in header order (all text); with
    ``keep_order`` its ``file_name`` and ``ts`` are carried along as the
    arrival order that the keyed tables need.
    """
    fields = list(S.EVENT_CSV_FIELDS)
    rows = raw.where(F.col("artist").isNotNull() & (F.col("artist") != ""))
    kept = project_positions(rows.select(*fields), KEPT_POSITIONS, S.EVENT_DATAFILE.names)
    if not keep_order:
        return kept
    order = rows.select(
        F.col("file_name"),
        F.col("ts").try_cast("bigint").alias("_ts"),
        *[F.col(f) for f in fields],
    )
    return project_positions(order, [0, 1] + [i + 2 for i in KEPT_POSITIONS], ["file_name", "_ts"] + S.EVENT_DATAFILE.names)


def _latest(events: DataFrame, key, columns) -> DataFrame:
    return last_per_key(events, key, ARRIVAL, columns)


def session_item_table(events: DataFrame) -> DataFrame:
    """One row per (sessionId, itemInSession) from its last event."""
    last = _latest(events, ["sessionId", "itemInSession"], ["artist", "song", "length"])
    return last.select(
        "sessionId", "itemInSession", "artist", "song", F.col("length").try_cast("float").alias("length")
    )


def user_session_table(events: DataFrame) -> DataFrame:
    """One row per (userId, sessionId, itemInSession), positioned in item text order."""
    last = _latest(
        events, ["userId", "sessionId", "itemInSession"], ["artist", "song", "firstName", "lastName"]
    )
    by_item = Window.partitionBy("userId", "sessionId").orderBy("itemInSession")
    return last.withColumn("position", F.row_number().over(by_item).cast("int")).select(*S.USER_SESSION.names)


def song_listener_table(events: DataFrame) -> DataFrame:
    """One row per (song, userId) with the names of the user's last event for it."""
    return _latest(events, ["song", "userId"], ["firstName", "lastName"]).select(*S.SONG_LISTENER.names)


# Lookups ---------------------------------------------------------------------------


def song_at_session_item(table: DataFrame, keys: DataFrame) -> DataFrame:
    """artist, song and length at the (sessionId, itemInSession) given in ``keys``."""
    return table.join(keys, ["sessionId", "itemInSession"], "left_semi").select("artist", "song", "length")


def session_playlist(table: DataFrame, keys: DataFrame) -> DataFrame:
    """The (userId, sessionId) playlist of ``keys`` in item text order."""
    return table.join(keys, ["userId", "sessionId"], "left_semi").select(
        "artist", "song", "itemInSession", "firstName", "lastName", "position"
    )


def song_listeners(table: DataFrame, songs: DataFrame) -> DataFrame:
    """Every user who played a song named in ``songs``."""
    return table.join(songs, ["song"], "left_semi").select("song", "userId", "firstName", "lastName")


def first_session_item(events: DataFrame) -> DataFrame:
    """Key of the first consolidated event by (file_name, ts, sessionId, itemInSession)."""
    order = [F.col(c).asc_nulls_first() for c in ARRIVAL + ["sessionId", "itemInSession"]]
    return events.orderBy(*order).limit(1).select("sessionId", "itemInSession")


def busiest_session(events: DataFrame, user: str) -> DataFrame:
    """(userId, sessionId) of the user's session with most events, smallest text on ties."""
    per = events.where(F.col("userId") == user).groupBy("userId", "sessionId").count()
    return per.orderBy(F.col("count").desc(), F.col("sessionId").asc()).limit(1).select("userId", "sessionId")


def most_played_song(events: DataFrame) -> DataFrame:
    """The song with most consolidated events, smallest text on ties."""
    per = events.groupBy("song").count()
    return per.orderBy(F.col("count").desc(), F.col("song").asc_nulls_first()).limit(1).select("song")


def merge_session_items(stored: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Merge later events into a stored session-item table; the batch wins per key.

    Within the batch the last event by arrival order wins, even if it is
    older than the stored one.  Stored keys the batch does not touch stay.
    """
    latest = session_item_table(batch_events)
    return upsert_keyed(stored, latest.withColumn("_b", F.lit(1)), ["sessionId", "itemInSession"], ["_b"])
