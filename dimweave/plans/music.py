"""Music play star schema: one fact (songplays) and four dimensions.

Inputs are a song catalog (one JSON record per song file, sometimes more) and
an app event log in which ``page = 'NextSong'`` marks a play.  The model comes
in four presets that differ in how plays are matched to songs and how keys
are made:

==========  ==========================  ===============  ===========  ==============
preset      song match                  unmatched plays  fan-out      play ID
==========  ==========================  ===============  ===========  ==============
upsert      title, artist, exact length kept, NULL IDs   never        dense serial
append      title, artist, whole secs   dropped          all matches  distinct int
lake        title, artist               dropped          all matches  distinct int
refresh     title, artist, whole secs   kept, NULL IDs   all matches  MD5 of content
==========  ==========================  ===============  ===========  ==============

Arrival order is made explicit: log rows are ordered by
``(ts, sessionId, itemInSession, file_path)`` and catalog records by
``(file_path, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave import spec as S
from dimweave.functions import (
    digits_to_int,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    hash_key,
    round_half_away,
    time_parts,
    unique_key,
)
from dimweave.operators.joins import lookup_first
from dimweave.operators.ordering import first_and_last_per_key, first_per_key, last_per_key, serial_key

PLAY_ORDER = ["ts", "sessionId", "itemInSession", "file_path"]
CATALOG_ORDER = ["file_path", "line_no"]


def plays(log: DataFrame) -> DataFrame:
    """Rows of the log that are plays (``page`` exactly ``NextSong``)."""
    return log.where(F.col("page") == "NextSong")


def user_plays(log: DataFrame) -> DataFrame:
    """Plays by logged-in users, with ``user_id`` as an integer."""
    return plays(log).withColumn("user_id", digits_to_int("userId")).where(
        F.col("user_id").isNotNull()
    )


def first_records(catalog: DataFrame) -> DataFrame:
    """The first record of each catalog file, as a per-file loader reads it."""
    return catalog.where(F.col("line_no") == 1)


# Dimensions --------------------------------------------------------------------


def songs_first(first: DataFrame) -> DataFrame:
    """One row per song ID from first records, the smallest file path winning."""
    return first_per_key(
        first.where(F.col("song_id").isNotNull()),
        "song_id",
        ["file_path"],
        ["title", "artist_id", "year", "duration"],
    )


def artists_first(first: DataFrame) -> DataFrame:
    """One row per artist ID from first records, the smallest file path winning."""
    return _artists_by(first, ["file_path"])


def artists_lake(catalog: DataFrame) -> DataFrame:
    """One row per artist ID over every record, smallest (file_path, line_no)."""
    return _artists_by(catalog, CATALOG_ORDER)


def _artists_by(rows: DataFrame, order) -> DataFrame:
    picked = first_per_key(
        rows.where(F.col("artist_id").isNotNull()),
        "artist_id",
        order,
        ["artist_name", "artist_location", "artist_latitude", "artist_longitude"],
    )
    return picked.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def songs_lake(catalog: DataFrame) -> DataFrame:
    """One row per song ID over every record, with the artist name."""
    return first_per_key(
        catalog.where(F.col("song_id").isNotNull()),
        "song_id",
        CATALOG_ORDER,
        ["title", "artist_id", "artist_name", "year", "duration"],
    )


def songs_append(staged_songs: DataFrame) -> DataFrame:
    """Every staged record with a song ID; repeats kept."""
    return staged_songs.where(F.col("song_id").isNotNull()).select(*S.SONGS_WHOLE.names)


def songs_distinct(staged_songs: DataFrame) -> DataFrame:
    """Distinct staged song tuples; NULLs compare equal."""
    return staged_songs.select(*S.SONGS_WHOLE.names).distinct()


def artists_distinct(staged_songs: DataFrame) -> DataFrame:
    """Distinct staged artist tuples with whole-unit coordinates."""
    return (
        staged_songs.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def users_upsert(log: DataFrame) -> DataFrame:
    """Identity from each user's first play, level from the last (even NULL)."""
    p = user_plays(log)
    picked = first_and_last_per_key(p, "user_id", PLAY_ORDER, ["firstName", "lastName", "gender"], ["level"])
    return picked.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def users_latest(log: DataFrame) -> DataFrame:
    """Every attribute from each user's newest play."""
    p = user_plays(log)
    last = last_per_key(
        p,
        "user_id",
        ["ts", "sessionId", "itemInSession"],
        ["firstName", "lastName", "gender", "level"],
    )
    return last.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def users_distinct(staged_events: DataFrame) -> DataFrame:
    """Distinct user tuples of staged plays; a level change gives a second row."""
    return (
        staged_events.where((F.col("page") == "NextSong") & F.col("userid").isNotNull())
        .select(
            F.col("userid").alias("user_id"),
            F.col("firstname").alias("first_name"),
            F.col("lastname").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def time_table(start_times: DataFrame, week_start: str) -> DataFrame:
    """Calendar parts of a ``start_time`` column, one row per input row."""
    parts = time_parts("start_time", week_start)
    return start_times.select("start_time", *[c.alias(n) for n, c in parts.items()])


def time_unique(log: DataFrame) -> DataFrame:
    """Distinct play instants at millisecond grain, Monday as weekday 0."""
    t = plays(log).select(epoch_ms_to_timestamp("ts").alias("start_time")).distinct()
    return time_table(t, "monday")


def time_lake(log: DataFrame) -> DataFrame:
    """Distinct play seconds, Monday as weekday 0."""
    t = plays(log).select(epoch_ms_to_second("ts").alias("start_time")).distinct()
    return time_table(t, "monday")


def time_per_play(fact: DataFrame) -> DataFrame:
    """One time row per fact row, Sunday as weekday 0."""
    return time_table(fact.select("start_time"), "sunday")


# Staging -------------------------------------------------------------------------


def stage_events(log: DataFrame) -> DataFrame:
    """Typed staging copy of the log: lower-case names, whole-unit numerics.

    Columns are matched to the staging spec by name ignoring case; missing
    ones are NULL and extra ones (``file_path``) are left out.
    """
    by_lower = {c.lower(): c for c in log.columns}

    def src(name):
        return F.col(by_lower[name]) if name in by_lower else F.lit(None)

    cols = []
    for name, type_ in S.STAGING_EVENTS.columns:
        if name in ("length", "registration"):
            cols.append(round_half_away(src(name).cast("double")).alias(name))
        elif name == "userid":
            cols.append(digits_to_int(src(name).cast("string")).alias(name))
        else:
            cols.append(src(name).cast(type_).alias(name))
    return log.select(*cols)


def stage_songs(catalog: DataFrame) -> DataFrame:
    """Typed staging copy of every catalog record, whole-unit coordinates."""
    whole = {"artist_latitude", "artist_longitude", "duration"}
    return catalog.select(
        *[
            (round_half_away(F.col(n).cast("double")) if n in whole else F.col(n).cast(t)).alias(n)
            for n, t in S.STAGING_SONGS.columns
        ]
    )


# Facts ---------------------------------------------------------------------------


def song_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs with their artist's name: the candidates a play is matched to."""
    return songs.join(
        artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id"
    ).select("song_id", "artist_id", "title", "artist_name", "duration")


def match_first(log: DataFrame, songs: DataFrame, artists: DataFrame, salt: int = 1) -> DataFrame:
    """Plays with the ``song_id`` and ``artist_id`` of their first exact match.

    A play matches a song whose title, artist name and duration equal the
    play's song, artist and length; the smallest song ID wins, and a play
    without a match keeps NULL IDs.  The row count never changes.  ``salt``
    spreads a hot song over several tasks (see ``lookup_first``).
    """
    return lookup_first(
        plays(log),
        song_lookup(songs, artists),
        ["song", "artist", "length"],
        ["title", "artist_name", "duration"],
        ["song_id"],
        ["song_id", "artist_id"],
        salt=salt,
    )


def _fact_columns(start_time, user_id):
    return [
        start_time.alias("start_time"),
        user_id.alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def songplays_upsert(log: DataFrame, songs: DataFrame, artists: DataFrame, start: int = 1) -> DataFrame:
    """One fact row per play; unmatched plays kept with NULL song and artist.

    A play matches a song whose title, artist name and duration equal the
    play's song, artist and length exactly.  With several candidates the
    smallest song ID wins, so a play never fans out.  ``songplay_id``
    numbers plays from ``start`` in log order.
    """
    # Numbering writes its input, so only what the fact needs goes in.
    needed = [*PLAY_ORDER, "userId", "level", "song_id", "artist_id", "location", "userAgent"]
    numbered = serial_key(match_first(log, songs, artists).select(*needed), "songplay_id", PLAY_ORDER, start=start)
    return numbered.select(
        "songplay_id",
        *_fact_columns(epoch_ms_to_timestamp("ts"), digits_to_int("userId")),
    )


def songplays_append(staged_events: DataFrame, staged_songs: DataFrame, start: int = 1) -> DataFrame:
    """Plays paired with every staged record matching on whole seconds; misses dropped.

    ``songplay_id`` holds distinct numbers from ``start`` up.
    """
    ev = staged_events.where(F.col("page") == "NextSong")
    so = staged_songs.select("song_id", "artist_id", "title", "artist_name", "duration")
    joined = ev.join(
        so,
        (ev["song"] == so["title"])
        & (ev["artist"] == so["artist_name"])
        & (ev["length"] == so["duration"]),
        "inner",
    )
    return joined.select(
        (unique_key() + start).alias("songplay_id"),
        epoch_ms_to_second("ts").alias("start_time"),
        F.col("userid").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionid").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
    )


def songplays_lake(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays paired with every one-per-ID song matching title and artist name."""
    p = plays(log)
    so = songs.select("song_id", "artist_id", "title", "artist_name")
    joined = p.join(so, (p["song"] == so["title"]) & (p["artist"] == so["artist_name"]), "inner")
    return joined.select(
        (unique_key() + 1).alias("songplay_id"),
        *_fact_columns(epoch_ms_to_second("ts"), digits_to_int("userId")),
    )


def songplays_refresh(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Every play, left-joined to staged records on whole seconds, hashed ID."""
    ev = staged_events.where(F.col("page") == "NextSong")
    so = staged_songs.select("song_id", "artist_id", "title", "artist_name", "duration")
    joined = ev.join(
        so,
        (ev["song"] == so["title"])
        & (ev["artist"] == so["artist_name"])
        & (ev["length"] == so["duration"]),
        "left",
    )
    start = epoch_ms_to_second("ts")
    return joined.select(
        hash_key(F.col("sessionid"), start).alias("songplay_id"),
        start.alias("start_time"),
        F.col("userid").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionid").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
    )
