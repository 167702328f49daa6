"""Datasets of many small partition folders."""

import os

import pytest

from dimweave.plans.jobs import run_lake


def _folders(root):
    return sorted(os.path.relpath(d, root) for d, _, files in os.walk(root) if any(f.endswith(".parquet") for f in files))


def _started():
    """How many processes this machine has started so far."""
    return int(next(line for line in open("/proc/stat") if line.startswith("processes")).split()[1])


def test_lake_export_starts_no_process_per_song_folder(spark, tmp_path):
    # Made-up catalog and log: 3,000 songs, each by an artist of its own.
    song = '{{"song_id": "S{0}", "title": "t{0}", "artist_id": "A{0}", "artist_name": "n{0}", "year": 2000, "duration": 1.5}}\n'
    (tmp_path / "in" / "song_data").mkdir(parents=True)
    (tmp_path / "in" / "song_data" / "all.json").write_text("".join(song.format(i) for i in range(3_000)))
    (tmp_path / "in" / "log_data").mkdir()
    play = '{"page": "NextSong", "song": "t7", "artist": "n7", "userId": "1", "level": "free", "ts": 1551398453388, "sessionId": 1, "itemInSession": 0}\n'
    (tmp_path / "in" / "log_data" / "day.json").write_text(play)
    before = _started()
    counts = {r.table_name: r.rows for r in run_lake(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert counts == {"songs": 3_000, "artists": 3_000, "users": 1, "time": 1, "songplays": 1}
    assert _started() - before < 3_000
