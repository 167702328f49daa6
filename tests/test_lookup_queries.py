"""Lookup tables and their fixed lookups against plain SQL on DuckDB."""

import pytest

from dimweave.queries import lookups as Q
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (Q.consolidate_event_csv, Q.CONSOLIDATE_EVENT_CSV_SQL),
    (Q.session_item_table, Q.SESSION_ITEM_TABLE_SQL),
    (Q.user_session_table, Q.USER_SESSION_TABLE_SQL),
    (Q.song_listener_table, Q.SONG_LISTENER_TABLE_SQL),
    (Q.song_at_session_item, Q.SONG_AT_SESSION_ITEM_SQL),
    (Q.session_playlist, Q.SESSION_PLAYLIST_SQL),
    (Q.song_listeners, Q.SONG_LISTENERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same(query(spark, d), duck(d), sql)


def test_positions_follow_text_order(spark):
    from dimweave.plans.lookups import user_session_table

    # Made-up events: items 1, 2 and 10 of one session.
    rows = [("f1", 1, "a", "s", "F", "L", "u", "9", item) for item in ("1", "2", "10")]
    df = spark.createDataFrame(
        rows, "file_name string, _ts bigint, artist string, song string, firstName string, lastName string, userId string, sessionId string, itemInSession string"
    )
    got = {r["itemInSession"]: r["position"] for r in user_session_table(df).collect()}
    assert got == {"1": 1, "10": 2, "2": 3}


def test_event_file_is_not_written_by_the_task_that_parses_all_exports(spark, tmp_path, monkeypatch):
    from dimweave import spec as S
    from dimweave.plans import jobs

    # Made-up exports of one event each.
    for i in range(3):
        values = {c: str(i) for c in S.EVENT_CSV_FIELDS}
        (tmp_path / f"{i}.csv").write_text(",".join(values) + "\n" + ",".join(f'"{v}"' for v in values.values()) + "\n")
    sources = []
    write = jobs.write_csv_quoted
    monkeypatch.setattr(jobs, "write_csv_quoted", lambda df, path: (sources.extend(df.inputFiles()), write(df, path)))
    load = jobs.run_lookups(spark, str(tmp_path), "lookups_parsed_once", str(tmp_path / "store"))
    assert sources and not any(f.endswith(".csv") for f in sources)
    assert load.datafile_lines == 4 and {r.rows for r in load.counts.collect()} == {3}
