"""Column functions: geohash cells, coordinate text, distance, text normalisation."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from geoenrich.functions.coords import coord_text, haversine_km, parse_coord
from geoenrich.functions.geohash import GEOHASH_ALPHABET, cell_index, geohash, geohash_of_index
from geoenrich.functions.text import normalize_text, normalize_text_value

# Known cells at precision 4, including midpoints, borders and the corners of the globe.
VECTORS = [
    (37.754154, -100.040754, "9y8y"),
    (57.64911, 10.40744, "u4pr"),
    (-33.8688, 151.2093, "r3gx"),
    (0.0, 0.0, "s000"),
    (-1e-20, -1e-20, "7zzz"),
    (0.17578125, 0.0, "s001"),
    (0.17578124, 0.0, "s000"),
    (90.0, 180.0, "zzzz"),
    (-90.0, -180.0, "0000"),
]


def bisect_geohash(lat: float, lng: float, precision: int) -> str:
    """Plain bisection: halve longitude and latitude in turn; a midpoint goes up."""
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    bits = []
    for k in range(5 * precision):
        axis = 0 if k % 2 == 0 else 1
        value = lng if axis == 0 else lat
        mid = (lo[axis] + hi[axis]) / 2
        if value >= mid:
            bits.append(1)
            lo[axis] = mid
        else:
            bits.append(0)
            hi[axis] = mid
    return "".join(
        GEOHASH_ALPHABET[int("".join(map(str, bits[i : i + 5])), 2)] for i in range(0, len(bits), 5)
    )


def test_geohash_vectors(spark):
    df = spark.createDataFrame(VECTORS, "lat double, lng double, want string")
    rows = df.select("want", geohash(F.col("lat"), F.col("lng")).alias("got")).collect()
    assert [r.got for r in rows] == [r.want for r in rows]


@pytest.mark.parametrize("precision", [1, 2, 4, 5, 7, 12])
def test_geohash_matches_bisection(spark, precision):
    rnd = random.Random(precision)
    points = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(400)]
    # Points on precision-4 borders, where rounding would move a point to a neighbour.
    points += [(j * 0.17578125, i * 0.3515625) for i in range(-3, 4) for j in range(-3, 4)]
    points += [(lat, lng) for lat, lng, _ in VECTORS]
    df = spark.createDataFrame(points, "lat double, lng double")
    got = [r[0] for r in df.select(geohash(F.col("lat"), F.col("lng"), precision)).collect()]
    assert got == [bisect_geohash(lat, lng, precision) for lat, lng in points]


def test_cell_index_round_trips_to_the_same_text(spark):
    rnd = random.Random(5)
    points = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(300)]
    df = spark.createDataFrame(points, "lat double, lng double")
    rows = df.select(
        geohash(F.col("lat"), F.col("lng")).alias("text"),
        geohash_of_index(cell_index(F.col("lat"), F.col("lng"))).alias("via_index"),
    ).collect()
    assert all(r.text == r.via_index for r in rows)


def test_invalid_positions_get_no_cell(spark):
    df = spark.createDataFrame(
        [(None, 1.0), (1.0, None), (float("nan"), 0.0), (95.5, 0.0), (0.0, -181.25)], "lat double, lng double"
    )
    assert [r[0] for r in df.select(geohash(F.col("lat"), F.col("lng"))).collect()] == [None] * 5


def test_precision_is_checked():
    with pytest.raises(ValueError):
        geohash(F.col("lat"), F.col("lng"), 13)


@pytest.mark.parametrize(
    "text, want",
    [
        ("37.5", 37.5),
        ("+37.5", 37.5),
        ("3.75e1", 37.5),
        ("  37.5 ", 37.5),
        ("-100.040754", -100.040754),
        ("", None),
        ("NA", None),
        ("na", None),
        ("n/a", None),
        ("37,5", None),
        ("null", None),
        (None, None),
    ],
)
def test_parse_coord(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_coord(F.col("t"))).first()[0] == want


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (51.5, -0.12, 48.85, 2.35), (10.0, 20.0, 10.0, 20.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == pytest.approx(2 * math.pi * 6371.0088 / 360, rel=1e-9)
    assert got[1] == pytest.approx(343.5, abs=1.0)
    assert got[2] == 0.0


def test_normalize_text(spark):
    # Made-up names with case, padding, doubled spaces and a decomposed accent.
    values = ["  Grand  Hotel ", "GRAND HOTEL", "Café Straße", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(normalize_text(F.col("t"))).collect()]
    assert got == [normalize_text_value(v) for v in values]
    assert got[:2] == ["grand hotel", "grand hotel"]
    assert got[2] == "caf\u00e9 strasse"
    assert got[3] is None


def test_coordinates_become_plain_decimal_text(spark):
    values = [0.0005, -0.00012345, 1e-9, 0.0, 12.5, -179.999, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", coord_text(F.col("v")).alias("text")).collect()
    assert [r.text for r in rows] == ["0.0005", "-0.00012345", "0.000000001", "0.0", "12.5", "-179.999", None]
    assert all(r.v is None or float(r.text) == r.v for r in rows)
