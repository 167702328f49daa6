"""Music star schema queries against plain SQL run on DuckDB."""

import pytest

from dimweave.queries import music as Q
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (Q.song_catalog_first_records, Q.SONG_CATALOG_FIRST_RECORDS_SQL),
    (Q.songs_dim_first, Q.SONGS_DIM_FIRST_SQL),
    (Q.artists_dim_first, Q.ARTISTS_DIM_FIRST_SQL),
    (Q.songs_dim_lake, Q.SONGS_DIM_LAKE_SQL),
    (Q.song_catalog_staging, Q.SONG_CATALOG_STAGING_SQL),
    (Q.play_log_staging, Q.PLAY_LOG_STAGING_SQL),
    (Q.songs_dim_append, Q.SONGS_DIM_APPEND_SQL),
    (Q.songs_dim_distinct, Q.SONGS_DIM_DISTINCT_SQL),
    (Q.artists_dim_distinct, Q.ARTISTS_DIM_DISTINCT_SQL),
    (Q.users_dim_upsert, Q.USERS_DIM_UPSERT_SQL),
    (Q.users_dim_latest, Q.USERS_DIM_LATEST_SQL),
    (Q.users_dim_distinct, Q.USERS_DIM_DISTINCT_SQL),
    (Q.time_dim_unique, Q.TIME_DIM_UNIQUE_SQL),
    (Q.time_dim_lake, Q.TIME_DIM_LAKE_SQL),
    (Q.songplays_upsert, Q.SONGPLAYS_UPSERT_SQL),
    (Q.songplays_refresh, Q.SONGPLAYS_REFRESH_SQL),
    (Q.time_dim_per_play, Q.TIME_DIM_PER_PLAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    d = data_dir(folder)
    df = query(spark, d)
    if query is Q.songplays_upsert and folder == "odd":
        # Plays sharing the whole ordering key may be numbered either way.
        cols = df.columns[1:]
        assert_same(df.select(*cols), duck(d), f"SELECT {', '.join(cols)} FROM ({sql})")
        return
    assert_same(df, duck(d), sql)


def test_serial_ids_follow_play_order(spark):
    d = data_dir("odd")
    df = Q.songplays_upsert(spark, d)
    ids = [r[0] for r in df.orderBy("start_time", "session_id", "songplay_id").select("songplay_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    rows = df.select("songplay_id", "start_time").collect()
    by_id = sorted(rows, key=lambda r: r[0])
    times = [r[1] for r in by_id]
    assert times == sorted(times)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_quality_checks(spark, folder):
    d = data_dir(folder)
    assert_same(Q.star_quality_checks(spark, d), duck(d), Q.STAR_QUALITY_CHECKS_SQL)


def test_partitioned_export(spark):
    d = data_dir("sf0.01")
    df = Q.song_plays_partitioned_export(spark, d)
    assert df.columns[-2:] == ["year", "month"]
    assert_same(df, duck(d), Q.SONG_PLAYS_PARTITIONED_EXPORT_SQL)
