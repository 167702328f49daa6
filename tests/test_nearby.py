"""Distance joins against the distance of every pair."""

from __future__ import annotations

import math
import random
import re

import pytest
from dimweave.queries import city
from tests.conftest import data_dir, duck


def points(n, seed):
    """Made-up places: a dense town, both sides of the date line, the poles, and a few anywhere."""
    pick = random.Random(seed)
    centres = [(40.7, -74.0), (-17.0, 179.999), (-17.0, -179.999), (90.0, 0.0), (-89.999, 50.0), (0.0, 0.0)]
    spots = [tuple(c + pick.gauss(0, 0.004) for c in pick.choice(centres)) for _ in range(n - 10)]
    return spots + [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(10)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crimes_near_listings(spark, folder):
    d = data_dir(folder)
    key = lambda row: tuple((v is not None, v) for v in row)
    found = sorted(map(tuple, city.listing_crime_exposure(spark, d).collect()), key=key)
    assert found == sorted(duck(d).execute(city.LISTING_CRIME_EXPOSURE_SQL).fetchall(), key=key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_neighbourhoods_of_crime_cells(spark, folder):
    d = data_dir(folder)
    rounded = lambda rows: sorted((*row[:4], round(row[4], 4), row[5]) for row in rows)
    found = rounded(city.crime_cell_neighbourhoods(spark, d).collect())
    assert found == rounded(duck(d).execute(city.CRIME_CELL_NEIGHBOURHOODS_SQL).fetchall())
