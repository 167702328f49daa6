"""Unmatched plays, retention and file manifests: hand-made rows, then plain SQL."""

from __future__ import annotations

import datetime as dt

import pytest


def staged(spark, plays, songs):
    """Made-up staged plays and catalog records, with the columns that do not matter left NULL."""
    from dimweave import spec as S

    events = spark.createDataFrame(plays, "page string, song string, artist string, length int, ts long, userid int")
    records = spark.createDataFrame(songs, "song_id string, title string, artist_name string, duration int, artist_id string")
    return S.STAGING_EVENTS.conform(events), S.STAGING_SONGS.conform(records)


def test_appended_plays_pair_with_every_record_of_their_whole_second(spark):
    from dimweave.plans.music import songplays_append

    plays = [("NextSong", "a", "x", 100, 5_999, 1), ("NextSong", "a", "x", 101, 7_000, 1), ("NextSong", "A", "x", 100, 8_000, 2),
             ("Home", "a", "x", 100, 9_000, 3), ("NextSong", None, "x", 100, 9_000, 3)]
    songs = [("S1", "a", "x", 100, "R1"), ("S1", "a", "x", 100, "R1"), ("S2", "a", "x", 100, "R2"), ("S3", "a", "y", 100, "R3")]
    found = songplays_append(*staged(spark, plays, songs), start=40).collect()
    assert sorted((r.user_id, r.song_id, r.artist_id, r.start_time) for r in found) == [
        (1, "S1", "R1", dt.datetime(1970, 1, 1, 0, 0, 5)), (1, "S1", "R1", dt.datetime(1970, 1, 1, 0, 0, 5)),
        (1, "S2", "R2", dt.datetime(1970, 1, 1, 0, 0, 5)),
    ]
    assert len({r.songplay_id for r in found}) == 3 and min(r.songplay_id for r in found) >= 40


def test_lake_plays_ignore_the_length_and_pair_with_one_song_per_id(spark):
    from dimweave import spec as S
    from dimweave.plans.music import songplays_lake, songs_lake

    plays = [("NextSong", "a", "x", 1.5, 5_999, "1"), ("NextSong", "a", "z", 1.5, 6_000, "1"), ("NextSong", "b", "x", None, 7_000, "")]
    log = S.PLAY_LOG.conform(spark.createDataFrame(plays, "page string, song string, artist string, length double, ts long, userId string"))
    songs = [("S1", "a", "x", "R1", "f1", 1), ("S1", "b", "x", "R9", "f2", 1), ("S2", "a", "x", "R2", "f3", 1), ("S4", "b", "x", "R4", "f4", 2)]
    catalog = spark.createDataFrame(songs, "song_id string, title string, artist_name string, artist_id string, file_path string, line_no int")
    catalog = catalog.selectExpr("*", "2000 AS year", "1.0D AS duration")
    found = songplays_lake(log, songs_lake(catalog)).collect()
    assert sorted((r.user_id or 0, r.song_id, r.artist_id) for r in found) == [(0, "S4", "R4"), (1, "S1", "R1"), (1, "S2", "R2")]
