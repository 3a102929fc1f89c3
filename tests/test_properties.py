"""Properties of the spatial keys and the geocoding join, and the shape of the daily plan."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_folders import table_dirs
from geoenrich.functions.geohash import geohash
from geoenrich.operators.geocoding import geocode_addresses, prepare_hotels
from geoenrich.sources import tables
from test_functions import bisect_geohash

DIRS = table_dirs()
IDS = [d.rstrip("/").rsplit("/", 1)[-1] for d in DIRS]

latitudes = st.floats(min_value=-90, max_value=90, allow_nan=False)
longitudes = st.floats(min_value=-180, max_value=180, allow_nan=False)
points = st.lists(st.tuples(latitudes, longitudes), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points)
def test_geohash_is_bisection_and_longer_cells_nest(spark, pts):
    df = spark.createDataFrame(pts, "lat double, lng double")
    cols = [geohash(F.col("lat"), F.col("lng"), p).alias(f"p{p}") for p in (3, 4, 5, 9)]
    for (lat, lng), row in zip(pts, df.select(*cols).collect()):
        assert row.p4 == bisect_geohash(lat, lng, 4)
        assert row.p4.startswith(row.p3)
        assert row.p5.startswith(row.p4)
        assert row.p9.startswith(row.p5)


@pytest.mark.parametrize("data_dir", DIRS, ids=IDS)
def test_geocoding_keeps_every_hotel_row_once(spark, data_dir):
    hotels = tables.hotels(spark, data_dir)
    geocoded = geocode_addresses(hotels, tables.gazetteer(spark, data_dir))
    assert Counter(r.id for r in geocoded.collect()) == Counter(r.id for r in hotels.collect())


@pytest.mark.parametrize("data_dir", DIRS, ids=IDS)
def test_preparing_prepared_hotels_changes_nothing(spark, data_dir):
    gazetteer = tables.gazetteer(spark, data_dir)
    once = prepare_hotels(tables.hotels(spark, data_dir), gazetteer)
    twice = prepare_hotels(once.drop("geohash"), gazetteer)
    assert Counter(tuple(r) for r in twice.collect()) == Counter(tuple(r) for r in once.collect())
