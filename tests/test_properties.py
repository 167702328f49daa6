"""Property tests of the keyed operators on small generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimweave.functions import grid_coordinate
from dimweave.operators.joins import lookup_first
from dimweave.operators.ordering import serial_key

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up user rows: (user_id, name, level, ts).
rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.sampled_from(["Ann", "Bo", "Cy", None]),
        st.sampled_from(["free", "paid", None]),
        st.integers(0, 50),
    ),
    min_size=0,
    max_size=25,
)

SCHEMA = "user_id int, name string, level string, ts int"
TARGET = "user_id int, name string, level string"


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def naive_upsert(stored, batch):
    out = {r[0]: list(r) for r in stored}
    firsts, lasts = {}, {}
    for uid, name, level, ts in sorted(batch, key=lambda r: (r[3], str(r[1]), str(r[2]))):
        firsts.setdefault(uid, name)
    for uid, name, level, ts in sorted(batch, key=lambda r: (r[3], str(r[1]), str(r[2]))):
        lasts[uid] = level
    for uid in lasts:
        if uid in out:
            out[uid][2] = lasts[uid]
        else:
            out[uid] = [uid, firsts[uid], lasts[uid]]
    return sorted(tuple(v) for v in out.values())


@SETTINGS
@given(left=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 100)), max_size=30),
       dim=st.lists(st.tuples(st.integers(0, 5), st.text(max_size=2)), max_size=12))
def test_lookup_never_changes_row_count(spark, left, dim):
    l_df = spark.createDataFrame(left, "k int, v int")
    d_df = spark.createDataFrame(dim, "dk int, name string")
    out = lookup_first(l_df, d_df, ["k"], ["dk"], ["name"], ["name"])
    assert out.count() == len(left)
    best = {}
    for k, name in dim:
        best[k] = min(best.get(k, name), name)
    for r in out.collect():
        assert r["name"] == best.get(r["k"])


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 20), st.integers(0, 3)), max_size=60), parts=st.integers(1, 6))
def test_serial_key_numbers_in_order(spark, values, parts):
    df = spark.createDataFrame(values, "a int, b int").repartition(parts)
    out = serial_key(df, "id", ["a", "b"], start=5, partitions=parts).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(5, 5 + len(values)))
    ordered = [(r["a"], r["b"]) for r in sorted(out, key=lambda r: r["id"])]
    assert ordered == sorted(values)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.floats(min_value=-200, max_value=200, allow_nan=False), min_size=1, max_size=200))
def test_grid_matches_exact_rounding(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(grid_coordinate("x")).collect()]
    assert got == ["%.3f" % x for x in xs]


def test_time_survives_any_session_zone(spark):
    from dimweave.functions import epoch_ms_to_timestamp, time_parts

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = set()
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(1552185022000,)], "ts bigint").select(epoch_ms_to_timestamp("ts").alias("t"))
            row = df.select("t", *[c.alias(n) for n, c in time_parts("t").items()]).first()
            results.add(tuple(row))
        assert len(results) == 1
        assert next(iter(results))[0] == dt.datetime(2019, 3, 10, 2, 30, 22)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@SETTINGS
@given(left=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 100)), max_size=40),
       dim=st.lists(st.tuples(st.integers(0, 3), st.text(max_size=2)), max_size=10),
       salt=st.integers(2, 5))
def test_salted_lookup_equals_plain_lookup(spark, left, dim, salt):
    l_df = spark.createDataFrame(left, "k int, v int")
    d_df = spark.createDataFrame(dim, "dk int, name string")
    plain = lookup_first(l_df, d_df, ["k"], ["dk"], ["name"], ["name"])
    salted = lookup_first(l_df, d_df, ["k"], ["dk"], ["name"], ["name"], salt=salt)
    assert salted.columns == plain.columns
    assert as_set(salted) == as_set(plain)
