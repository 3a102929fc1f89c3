"""Spatial keys: reading validation, geohash cells for hotels and readings, and cell joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.coords import parse_coord, parse_coord_sql
from geoenrich.functions.geohash import DEFAULT_PRECISION, geohash, valid_position
from geoenrich.functions.geohash import geohash_sql
from geoenrich.operators.geocoding import PREPARED_HOTELS_SQL
from geoenrich.operators.split_join import join_in_parts
from geoenrich.schemas import WEATHER_COLUMNS


class InvalidReadingError(ValueError):
    """Raised by ``on_invalid="error"`` when a reading cannot be placed or averaged."""


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def reading_problem(lat: Column = None, lng: Column = None, f: Column = None, c: Column = None) -> Column:
    """Why a reading is unusable, or NULL: a bad position first, then a missing temperature."""
    lat = F.col("lat") if lat is None else lat
    lng = F.col("lng") if lng is None else lng
    f = F.col("avg_tmpr_f") if f is None else f
    c = F.col("avg_tmpr_c") if c is None else c
    return (
        F.when(~valid_position(lat, lng), F.lit("invalid_position"))
        .when(~_finite(f) | ~_finite(c), F.lit("invalid_temperature"))
    )


def validate_readings(weather: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """All readings with ``reason`` (NULL when valid) and the ``geohash`` cell of valid ones."""
    return weather.select(
        *WEATHER_COLUMNS,
        geohash(F.col("lat"), F.col("lng"), precision).alias("geohash"),
        reading_problem().alias("reason"),
    )


def valid_readings(weather: DataFrame, precision: int = DEFAULT_PRECISION, *, on_invalid: str = "skip") -> DataFrame:
    """Valid readings with their cell; invalid ones are skipped, or raise with ``on_invalid="error"``.

    The check runs inside the same projection as the cell, so ``"error"`` costs no
    extra pass: an invalid row raises in the task that reads it.
    """
    checked = validate_readings(weather, precision)
    if on_invalid == "error":
        checked = checked.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(F.lit("invalid reading: "), F.col("reason")))),
        )
    elif on_invalid != "skip":
        raise ValueError("on_invalid must be 'skip' or 'error'")
    return checked.where(F.col("reason").isNull()).drop("reason")


def quarantined_readings(weather: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Invalid readings with the columns of valid ones and the reason they were set aside."""
    return validate_readings(weather, precision).where(F.col("reason").isNotNull())


def geohash_hotels(hotels: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Each hotel row with the cell of its text coordinates; NULL when unparsable or out of range."""
    lat, lng = parse_coord(F.col("latitude")), parse_coord(F.col("longitude"))
    return hotels.select("id", "latitude", "longitude", geohash(lat, lng, precision).alias("geohash"))


def geohash_weather(weather: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Each reading with the cell of its position; NULL for a NULL, NaN or out-of-range position."""
    return weather.select("lng", "lat", "wthr_date", geohash(F.col("lat"), F.col("lng"), precision).alias("geohash"))


def invalid_positions(weather: DataFrame) -> DataFrame:
    """Readings whose position cannot be given a cell."""
    return weather.where(~valid_position(F.col("lat"), F.col("lng"))).select(
        *WEATHER_COLUMNS, F.lit("invalid_position").alias("reason")
    )


_JOIN_READING_COLUMNS = ("geohash", "lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "year", "month", "day")


def _pair_by_cell(readings: DataFrame, hotels: DataFrame, how: str) -> DataFrame:
    located = hotels.where(F.col("geohash").isNotNull()).select("geohash", "id", "name")
    return join_in_parts(readings.select(*_JOIN_READING_COLUMNS), located, ["geohash"], how)


def geohash_left_join(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Every reading paired with every hotel row of its cell, plus readings with no hotel.

    Repeated rows on either side multiply, as in any equi-join; NULL cells never match.
    """
    return _pair_by_cell(readings, hotels, "left")


def geohash_matched_join(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Every reading paired with every hotel row of its cell; readings without a hotel are dropped.

    This is the join the daily job is defined by. The job itself never builds it:
    it averages readings per cell first (see ``plans.hotel_weather``).
    """
    return _pair_by_cell(readings, hotels, "inner")


# Reference SQL over a table named weather.


VALID_READINGS_SQL = f"""
SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, {geohash_sql('lat', 'lng')} AS geohash
FROM weather
WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
  AND avg_tmpr_f IS NOT NULL AND NOT isnan(avg_tmpr_f)
  AND avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c)
"""

GEOHASH_WEATHER_SQL = f"SELECT lng, lat, wthr_date, {geohash_sql('lat', 'lng')} AS geohash FROM weather"

GEOHASH_HOTELS_SQL = f"""
SELECT id, latitude, longitude,
       {geohash_sql(parse_coord_sql('latitude'), parse_coord_sql('longitude'))} AS geohash
FROM hotels
"""

WEATHER_INGEST_SQL = VALID_READINGS_SQL

_JOIN_SQL = f"""
WITH r AS ({VALID_READINGS_SQL}), h AS ({PREPARED_HOTELS_SQL})
SELECT r.geohash, r.lng, r.lat, r.avg_tmpr_f, r.avg_tmpr_c, r.year, r.month, r.day, h.id, h.name
FROM r {{kind}} JOIN h ON r.geohash = h.geohash
"""

WEATHER_HOTEL_LEFT_JOIN_SQL = _JOIN_SQL.format(kind="LEFT")
WEATHER_HOTEL_MATCHED_JOIN_SQL = _JOIN_SQL.format(kind="INNER")
