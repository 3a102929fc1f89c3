"""Hotel coordinate cleaning: the project's drop rules, typed coordinates and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.coords import parse_coord, parse_coord_sql


def drop_null_coords(hotels: DataFrame, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Keep rows whose latitude and longitude are both non-NULL; empty text counts as present."""
    return hotels.where(F.col(lat).isNotNull() & F.col(lng).isNotNull())


def drop_na_coords(hotels: DataFrame, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Drop rows whose latitude or longitude is NULL or exactly ``NA``.

    The comparison is case-sensitive and untrimmed, as in the project's cleaning:
    ``na``, ``N/A``, ``" NA"`` and empty text stay and are repaired by geocoding.
    """
    return drop_null_coords(hotels, lat, lng).where((F.col(lat) != "NA") & (F.col(lng) != "NA"))


def parse_hotel_coords(hotels: DataFrame, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Add ``lat`` and ``lng`` doubles parsed from the coordinate text; malformed text gives NULL."""
    return hotels.withColumn("lat", parse_coord(F.col(lat))).withColumn("lng", parse_coord(F.col(lng)))


def coords_problem(lat_text, lng_text) -> "F.Column":
    """The first problem of a hotel's stored coordinates, or NULL when they are usable."""
    lat, lng = parse_coord(lat_text), parse_coord(lng_text)
    return (
        F.when(lat_text.isNull() | lng_text.isNull(), F.lit("null"))
        .when((lat_text == "NA") | (lng_text == "NA"), F.lit("na"))
        .when(lat.isNull() | lng.isNull(), F.lit("unparsable"))
        .when(~lat.between(-90.0, 90.0) | ~lng.between(-180.0, 180.0), F.lit("out_of_range"))
        .when((lat == 0.0) & (lng == 0.0), F.lit("zero"))
    )


def hotel_coords_quarantine(hotels: DataFrame) -> DataFrame:
    """Hotel rows whose stored coordinates are unusable, with the first reason that applies."""
    return (
        hotels.select("id", "latitude", "longitude", coords_problem(F.col("latitude"), F.col("longitude")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# Reference SQL over a table named hotels.

DROP_NULL_COORDS_SQL = """
SELECT id, name, country, city, address, latitude, longitude FROM hotels
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

DROP_NA_COORDS_SQL = """
SELECT id, name, country, city, address, latitude, longitude FROM hotels
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 'NA' AND longitude <> 'NA'
"""

PARSE_HOTEL_COORDS_SQL = f"""
SELECT id, {parse_coord_sql('latitude')} AS lat, {parse_coord_sql('longitude')} AS lng FROM hotels
"""

HOTEL_COORDS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT id, latitude, longitude,
         CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'null'
              WHEN latitude = 'NA' OR longitude = 'NA' THEN 'na'
              WHEN lat IS NULL OR lng IS NULL THEN 'unparsable'
              WHEN NOT (lat BETWEEN -90 AND 90) OR NOT (lng BETWEEN -180 AND 180) THEN 'out_of_range'
              WHEN lat = 0 AND lng = 0 THEN 'zero' END AS reason
  FROM (SELECT *, {parse_coord_sql('latitude')} AS lat, {parse_coord_sql('longitude')} AS lng FROM hotels)
) WHERE reason IS NOT NULL
"""
