"""Rules of the daily job on small rows built here: cleaning, geocoding, grouping, sorting, writing.

Hotels, addresses and readings below are made up for the tests.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from geoenrich.operators.aggregates import sort_by_date
from geoenrich.operators.geocoding import geocode_addresses, prepare_hotels
from geoenrich.operators.spatial import valid_readings
from geoenrich.schemas import GAZETTEER_SCHEMA, WEATHER_SCHEMA, conform_gazetteer, conform_hotels

HOTEL_DDL = "id string, name string, country string, city string, address string, latitude string, longitude string"

# An invented address, a position for it, and the precision-4 cell of that position (9y8y).
ADDRESS = "77 W Pellingham Blvd"
LAT, LNG = 37.754154, -100.040754


def _hotels(spark, rows):
    return conform_hotels(spark.createDataFrame(rows, HOTEL_DDL))


def _gazetteer(spark, rows):
    return conform_gazetteer(spark.createDataFrame(rows, GAZETTEER_SCHEMA))


def _weather(spark, rows):
    """Rows of (lat, lng, celsius, year, month, day)."""
    full = [
        (lng, lat, c * 1.8 + 32 if c is not None else None, c, f"{y}-{int(m):02d}-{int(d):02d}", y, m, d)
        for lat, lng, c, y, m, d in rows
    ]
    return spark.createDataFrame(full, WEATHER_SCHEMA)


def test_known_address_resolves_and_gets_its_cell(spark):
    hotels = _hotels(spark, [("1", "Inn", None, "Dodge City", ADDRESS, "1.0", "2.0")])
    gaz = _gazetteer(spark, [(ADDRESS, "US", 1, LAT, LNG)])
    row = geocode_addresses(hotels, gaz).first()
    assert (row.geo_lat, row.geo_lng) == (LAT, LNG)
    assert prepare_hotels(hotels, gaz).first().geohash == "9y8y"


def test_missing_coordinates_are_dropped_but_other_junk_is_repaired(spark):
    rows = [
        ("1", "A", "US", "c", ADDRESS, None, "1.0"),
        ("2", "A", "US", "c", ADDRESS, "NA", "1.0"),
        ("3", "A", "US", "c", ADDRESS, "na", "1.0"),
        ("4", "A", "US", "c", ADDRESS, "n/a", "n/a"),
        ("5", "A", "US", "c", ADDRESS, "", "1.0"),
        ("6", "A", "US", "c", ADDRESS, "10.0", "20.0"),
    ]
    prepared = prepare_hotels(_hotels(spark, rows), _gazetteer(spark, [(ADDRESS, "US", 1, LAT, LNG)]))
    got = {r.id: (r.latitude, r.longitude, r.geohash) for r in prepared.collect()}
    assert set(got) == {"3", "4", "5", "6"}
    assert all(v == (str(LAT), str(LNG), "9y8y") for v in got.values())


def test_unresolved_addresses_are_dropped(spark):
    hotels = _hotels(spark, [("1", "A", "US", "c", "nowhere 1", "10.0", "20.0")])
    assert prepare_hotels(hotels, _gazetteer(spark, [(ADDRESS, "US", 1, LAT, LNG)])).count() == 0


def test_country_restricts_the_lookup_and_null_country_takes_the_best_anywhere(spark):
    gaz = _gazetteer(
        spark,
        [
            (ADDRESS, "ZZ", 0, 1.0, 1.0),
            (ADDRESS, "US", 2, 2.0, 2.0),
            (ADDRESS, "US", 1, 3.0, 3.0),
            (ADDRESS, "US", 1, 3.0, 3.0),
            (ADDRESS, "US", 1, None, None),
            ("only abroad", "ZZ", 1, 4.0, 4.0),
        ],
    )
    hotels = _hotels(
        spark,
        [
            ("us", "A", "US", "c", ADDRESS, "0", "0"),
            ("none", "A", None, "c", ADDRESS, "0", "0"),
            ("miss", "A", "US", "c", "only abroad", "0", "0"),
        ],
    )
    got = {r.id: (r.geo_rank, r.geo_lat, r.geo_lng) for r in geocode_addresses(hotels, gaz).collect()}
    assert got == {"us": (1, 3.0, 3.0), "none": (0, 1.0, 1.0), "miss": (None, None, None)}


def test_rank_ties_go_to_the_smaller_position_and_never_multiply_hotels(spark):
    gaz = _gazetteer(spark, [(ADDRESS, "US", 1, 5.0, 5.0), (ADDRESS, "US", 1, 4.0, 9.0), (ADDRESS, "US", 1, 4.0, 8.0)])
    hotels = _hotels(spark, [("1", "A", "US", "c", ADDRESS, "0", "0")] * 3)
    rows = geocode_addresses(hotels, gaz).collect()
    assert len(rows) == 3
    assert {(r.geo_lat, r.geo_lng) for r in rows} == {(4.0, 8.0)}


def test_invalid_readings_are_skipped_or_raise(spark):
    weather = _weather(spark, [(95.0, 0.0, 1.0, "2026", "8", "1"), (1.0, 1.0, None, "2026", "8", "1"), (1.0, 1.0, 2.0, "2026", "8", "1")])
    assert valid_readings(weather).count() == 1
    with pytest.raises(Exception, match="invalid reading"):
        valid_readings(weather, on_invalid="error").collect()
    readings = valid_readings(weather)
    assert readings.where(F.col("geohash") == "zzzz").count() == 0


def test_dates_sort_as_text_by_default_and_as_numbers_on_request(spark):
    df = spark.createDataFrame([("2026", "2", "1"), ("2026", "10", "1")], "year string, month string, day string")
    assert [r.month for r in sort_by_date(df).collect()] == ["10", "2"]
    assert [r.month for r in sort_by_date(df, numeric=True).collect()] == ["2", "10"]
