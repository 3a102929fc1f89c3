"""Fixed schemas of the hotel, weather, gazetteer, change-feed and result tables.

Inputs are bound to these schemas by column name, never by position: a CSV
header in another order, or a Parquet file with extra columns, gives the same
rows. Required columns are checked before binding, because binding fills a
missing nullable column with NULL and would otherwise hide it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOTEL_COLUMNS = ("id", "name", "country", "city", "address", "latitude", "longitude")
# A hotel list without these cannot be cleaned, geocoded or grouped.
HOTEL_REQUIRED = ("name", "address", "latitude", "longitude")

HOTEL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in HOTEL_COLUMNS]
    + [T.StructField("geohash", T.StringType(), True)]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("lng", T.DoubleType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("avg_tmpr_f", T.DoubleType(), True),
        T.StructField("avg_tmpr_c", T.DoubleType(), True),
        T.StructField("wthr_date", T.StringType(), True),
        T.StructField("year", T.StringType(), True),
        T.StructField("month", T.StringType(), True),
        T.StructField("day", T.StringType(), True),
    ]
)
WEATHER_COLUMNS = tuple(f.name for f in WEATHER_SCHEMA.fields)
WEATHER_REQUIRED = ("lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "year", "month", "day")

GAZETTEER_SCHEMA = T.StructType(
    [
        T.StructField("address", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("match_rank", T.IntegerType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lng", T.DoubleType(), True),
    ]
)

HOTEL_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("hotel_id", T.StringType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("changed_at", T.TimestampNTZType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in HOTEL_COLUMNS[1:]]
)

DATE_PARTS = ("year", "month", "day")

RESULT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("year", "month", "day", "name", "geohash")]
    + [T.StructField(c, T.DoubleType(), True) for c in ("avg_tmpr_f", "avg_tmpr_c", "avg_lng", "avg_lat")]
)
RESULT_COLUMNS = tuple(f.name for f in RESULT_SCHEMA.fields)


class MissingColumnsError(ValueError):
    """Raised when an input lacks a column the job cannot do without."""


def require_columns(df: DataFrame, required, what: str) -> None:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} input lacks required column(s): {', '.join(missing)}")


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their types; absent ones become NULL."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def conform_hotels(df: DataFrame) -> DataFrame:
    """Bind a hotel table to ``HOTEL_SCHEMA`` by name, with a NULL ``geohash`` column."""
    require_columns(df, HOTEL_REQUIRED, "hotel")
    return bind_by_name(df.drop("geohash"), HOTEL_SCHEMA)


def conform_weather(df: DataFrame) -> DataFrame:
    """Bind a weather table to ``WEATHER_SCHEMA`` by name; date parts become text."""
    require_columns(df, WEATHER_REQUIRED, "weather")
    return bind_by_name(df, WEATHER_SCHEMA)


def conform_gazetteer(df: DataFrame) -> DataFrame:
    require_columns(df, ("address", "match_rank", "lat", "lng"), "gazetteer")
    return bind_by_name(df, GAZETTEER_SCHEMA)


def conform_hotel_changes(df: DataFrame) -> DataFrame:
    require_columns(df, ("seq", "hotel_id", "op", "changed_at"), "hotel change")
    return bind_by_name(df, HOTEL_CHANGES_SCHEMA)
