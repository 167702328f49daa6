"""Song recommendations: rules on a small made-up log, and hits on later plays of a real-sized one."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from dimweave.plans.recommendations import recommend_songs

CUT = dt.datetime(2019, 4, 21)
CUT_MS = int(CUT.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
SCHEMA = "page string, userId string, song string, artist string, ts long"


def play(user, song, ts=CUT_MS - 1, page="NextSong", artist="x"):
    return (page, str(user), song, artist, ts)


def by_user(df):
    found = {}
    for row in df.orderBy("user_id", "rank").collect():
        found.setdefault(row.user_id, []).append(row.song)
    return found


def test_listeners_get_songs_of_their_taste(spark):
    """Two made-up crowds that share no song."""
    pick = random.Random(1)
    rows = [play(user, f"{'rock' if user % 2 else 'folk'} {song}") for user in range(1, 61) for song in pick.sample(range(30), 12)]
    found = by_user(recommend_songs(spark.createDataFrame(rows, SCHEMA), CUT, halvings=1))
    assert found.keys() == set(range(1, 61))
    for user, songs in found.items():
        heard = {row[2] for row in rows if row[1] == str(user)}
        assert len(songs) == len(set(songs)) == 10 and not heard & set(songs)
    matching = sum(song.startswith("rock" if user % 2 else "folk") for user, songs in found.items() for song in songs)
    assert matching > 0.9 * 600


def test_few_songs_and_ignored_rows(spark):
    rows = [play(1, "a"), play(1, "b"), play(2, "a"), play(2, "c"), play(2, "c")]
    rows += [play(3, "a", ts=CUT_MS), play(1, "late", ts=CUT_MS), play("", "d"), play("x1", "d"), play(1, None), play(2, "home", page="Home")]
    found = by_user(recommend_songs(spark.createDataFrame(rows, SCHEMA), CUT))
    assert found == {1: ["c"], 2: ["b"]}
    alone = recommend_songs(spark.createDataFrame([play(1, "a")], SCHEMA), CUT)
    assert alone.count() == 0
    assert recommend_songs(spark.createDataFrame([], SCHEMA), CUT).columns == alone.columns


BASELINE_HITS = f"""
WITH p AS (SELECT TRY_CAST(userId AS INTEGER) AS user_id, song, artist, ts < {CUT_MS} AS early FROM play_log
           WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+') AND song IS NOT NULL AND artist IS NOT NULL),
n AS (SELECT song, artist, count(*) AS plays FROM p WHERE early GROUP BY 1, 2),
heard AS (SELECT DISTINCT user_id, song, artist FROM p WHERE early),
best AS (SELECT user_id, song, artist FROM (SELECT DISTINCT user_id FROM heard) u, n
         WHERE NOT EXISTS (SELECT 1 FROM heard h WHERE h.user_id = u.user_id AND h.song = n.song AND h.artist = n.artist)
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, song, artist) <= 10)
SELECT count(*) FROM {{table}} b
WHERE EXISTS (SELECT 1 FROM p WHERE NOT early AND p.user_id = b.user_id AND p.song = b.song AND p.artist = b.artist)
"""
