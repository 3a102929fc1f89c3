"""Coordinate text parsing and great-circle distance as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for all distances, in kilometres.
EARTH_RADIUS_KM = 6371.0088

# A decimal number: optional sign, digits with one optional point, optional exponent,
# with white space allowed around it. Anything else ("NA", "n/a", "37,5", "") is not a number.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def parse_coord(text: Column) -> Column:
    """Decimal value of coordinate text, or NULL when the text is not a plain decimal number.

    Malformed text never stops a job: the pattern guards the cast, and ``try_cast``
    keeps ANSI mode from raising on anything the pattern lets through.
    """
    number = F.regexp_extract(text, DECIMAL_TEXT, 1)
    return F.when(text.rlike(DECIMAL_TEXT), number.try_cast("double"))


def parse_coord_sql(text: str) -> str:
    """``parse_coord`` as SQL for an engine with RE2 regular expressions."""
    return (
        f"(case when regexp_matches({text}, '{DECIMAL_TEXT}') "
        f"then try_cast(regexp_extract({text}, '{DECIMAL_TEXT}', 1) as double) end)"
    )


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in kilometres on a sphere of radius ``EARTH_RADIUS_KM``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """``haversine_km`` as SQL."""
    return (
        f"({2 * EARTH_RADIUS_KM!r} * asin(sqrt(least(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2), 1.0))))"
    )


def coord_text(value: Column) -> Column:
    """Plain decimal text of a numeric coordinate, as the position is written back onto a hotel row.

    Values close to zero, which a cast writes with an exponent, are spelled out with the same digits.
    """
    text = value.cast("string")
    small = r"^(-?)(\d)\.(\d+)E-(\d+)$"
    sign, first, others, exponent = (F.regexp_extract(text, small, k) for k in range(1, 5))
    digits = F.concat(first, F.when(others == "0", "").otherwise(others))
    spelled = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), exponent.try_cast("int") - 1), digits)
    return F.when(text.rlike(small), spelled).otherwise(text)
