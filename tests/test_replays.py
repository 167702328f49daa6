"""Filtering replayed log lines from a file stream."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from dimweave.streaming.replays import filter_replays, first_lines, make_replay_writer, replayed_lines

SCHEMA = "user string, song string, ts long, file_path string"
DAY = 86_400_000
#: A made-up log: repeats in one file, replays days later, NULLs, and lines that differ only by case or a space.
LOG = {
    "2019/1.json": [("u", "a", 5), ("u", "a", 5), ("u", "A", 5), ("u", "a ", 5), ("u", None, 5), (None, None, None)] + [("hot", "x", 6)] * 50,
    "2019/2.json": [("u", "a", DAY + 5), ("u", None, 5), ("hot", "x", 6)],
    "2019/3.json": [("u", "a", DAY + 5), ("v", "b", 2 * DAY), (None, None, None)],
    "2019/9.json": [("u", "a", 5), ("hot", "x", 6), ("hot", "x", 6), ("w", "c", 9 * DAY)],
}


def expected():
    files = defaultdict(Counter)
    for path, lines in LOG.items():
        for line in lines:
            files[line][path] += 1
    firsts = {(*line, min(paths)) for line, paths in files.items()}
    again = {(*line, path): n - (path == min(paths)) for line, paths in files.items() for path, n in paths.items()}
    return firsts, {line: n for line, n in again.items() if n}


def arrive(spark, folder, paths):
    rows = [(*line, path) for path in paths for line in LOG[path]]
    spark.createDataFrame(rows, SCHEMA).repartition(1).write.mode("append").partitionBy("file_path").parquet(folder)


def run(spark, work):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{work}/log")
    filter_replays(stream, f"{work}/clean", f"{work}/checkpoint").awaitTermination()


def check(spark, work):
    firsts, again = expected()
    found = [tuple(row) for row in first_lines(spark, f"{work}/clean").collect()]
    assert len(found) == len(firsts) and set(found) == firsts
    assert {tuple(row)[:4]: row.copies for row in replayed_lines(spark, f"{work}/clean").collect()} == again


def test_lines_pass_once_across_restarts(spark, tmp_path):
    paths = sorted(LOG)
    arrive(spark, f"{tmp_path}/log", paths[:2])
    run(spark, tmp_path)
    arrive(spark, f"{tmp_path}/log", paths[2:])
    run(spark, tmp_path)
    check(spark, tmp_path)
    # Without its last commit the query repeats that batch, as after a stop between writing and committing.
    commits = f"{tmp_path}/checkpoint/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    run(spark, tmp_path)
    check(spark, tmp_path)


@pytest.mark.parametrize("batches", [[3, 2, 1, 0], [1, 3, 0, 2]])
def test_order_of_arrival_does_not_matter(spark, tmp_path, batches):
    write = make_replay_writer(spark, f"{tmp_path}/clean")
    paths = sorted(LOG)
    for batch_id, i in enumerate(batches):
        rows = [(*line, paths[i]) for line in LOG[paths[i]]]
        write(spark.createDataFrame(rows, SCHEMA), batch_id)
    firsts, _ = expected()
    found = [tuple(row) for row in first_lines(spark, f"{tmp_path}/clean").collect()]
    assert len(found) == len(firsts) and set(found) == firsts


def test_an_empty_batch_stores_nothing(spark, tmp_path):
    make_replay_writer(spark, f"{tmp_path}/clean")(spark.createDataFrame([], SCHEMA), 0)
    assert not os.path.exists(f"{tmp_path}/clean")


def test_lines_that_came_in_order_are_not_shuffled_to_read_them(spark, tmp_path):
    write = make_replay_writer(spark, f"{tmp_path}/clean")
    for batch_id, path in enumerate(sorted(LOG)):
        write(spark.createDataFrame([(*line, path) for line in LOG[path]], SCHEMA), batch_id)
    lines = first_lines(spark, f"{tmp_path}/clean")
    assert {tuple(row) for row in lines.collect()} == expected()[0]
    assert "Exchange" not in lines._jdf.queryExecution().toString()
