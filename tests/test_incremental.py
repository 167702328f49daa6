"""Batches of the incremental play load: what is stored, and how often a batch is read."""

from __future__ import annotations

from dimweave import spec as S
from dimweave.streaming import incremental, ledger


def lines(spark, *rows):
    """Made-up log lines: time, user ID, level and song."""
    names = [*S.PLAY_LOG.names, "file_path"]
    base = {"page": "NextSong", "sessionId": 1, "itemInSession": 0, "artist": "B", "length": 200.5, "firstName": "Ada", "file_path": "a.json"}
    rows = [base | dict(zip(("ts", "userId", "level", "song", "page"), row)) for row in rows]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], f"{S.PLAY_LOG.ddl()}, file_path string")


def writer(spark, root):
    songs = spark.createDataFrame([("SO1", "A", "AR", 2000, 200.5)], "song_id string, title string, artist_id string, year int, duration double")
    artists = spark.createDataFrame([("AR", "B")], "artist_id string, name string")
    return incremental.make_batch_writer(spark, songs, artists, f"{root}/fact", f"{root}/users")


def test_a_batch_is_read_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    log = lines(spark, *((i, str(i % 7), "free", "A") for i in range(50)))
    writer(spark, tmp_path)(log.mapInArrow(count, log.schema), 0)
    assert seen.value == 50
    assert incremental.ingested_fact(spark, str(tmp_path / "fact")).count() == 50
    assert incremental.ingested_users(spark, str(tmp_path / "fact")).count() == 7


def test_odd_lines_and_batches_without_plays(spark, tmp_path):
    write, fact = writer(spark, tmp_path), str(tmp_path / "fact")
    batches = [
        [(1, "7", "free", "A", "Home")],
        [(2, "7", "free", "A"), (2, "7", "free", "A"), (3, None, "free", None), (4, "", None, "C"), (5, "8", "paid", "A")],
        [],
        [(6, "7", None, "A"), (7, "9", "free", None, None)],
    ]
    for i, rows in enumerate(batches):
        write(lines(spark, *rows), i)
    found = sorted((r.songplay_id, r.user_id, r.level, r.song_id) for r in incremental.ingested_fact(spark, fact).collect())
    assert found == [(1, 7, "free", "SO1"), (2, 7, "free", "SO1"), (3, None, "free", None), (4, None, None, None), (5, 8, "paid", "SO1"), (6, 7, None, "SO1")]
    assert sorted((r.user_id, r.level) for r in incremental.ingested_users(spark, fact).collect()) == [(7, None), (8, "paid")]
    recorded = ledger.committed(spark, f"{fact}/_ledger").orderBy("batch_id").collect()
    assert [r.max_id for r in recorded] == [0, 5, 5, 6]
