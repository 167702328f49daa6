"""Plan checks: library queries stay in the JVM and never build all pairs.

Python evaluation nodes would move every row through a Python worker, and a
cartesian product or nested-loop join would compare all pairs; neither may
appear in the physical plan of a library query.
"""

import pytest

from dimweave.plans import lookups as lookup_plans
from dimweave.plans import music as music_plans
from dimweave.queries import city, lookups, music
from dimweave.queries._io import table
from tests.conftest import data_dir


# These queries write their table and read it back, so the plans that build it are looked at instead.
def crime_fact(spark, d):
    return city.model(spark, d).crime


def listing_fact(spark, d):
    return city.model(spark, d).listing


def songplays_lake(spark, d):
    return music_plans.songplays_lake(table(spark, d, "play_log"), music_plans.songs_lake(table(spark, d, "song_files")))


def user_session_table(spark, d):
    return lookup_plans.user_session_table(lookup_plans.consolidate_events(table(spark, d, "event_csv")))


QUERIES = [
    music.songplays_upsert,
    music.songplays_append,
    songplays_lake,
    music.songplays_refresh,
    music.users_dim_upsert,
    music.time_dim_unique,
    crime_fact,
    listing_fact,
    city.listing_crime_exposure,
    city.crime_cell_neighbourhoods,
    city.neighbourhood_crime_and_price,
    city.crime_cells_without_listing,
    city.null_count_profile,
    city.city_load_reconcile,
    city.primary_key_check,
    user_session_table,
    lookups.session_playlist,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_python_or_pairs(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, node


def test_calendar_is_broadcast(spark):
    text = plan_text(crime_fact(spark, data_dir("sf0.001")))
    assert text.count("BroadcastHashJoin") >= 3
