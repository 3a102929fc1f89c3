"""Checks of the weather feed: copies, unit mix-ups, date spellings, conflicts and outliers.

Counting copies groups on all eight columns; Spark's grouping treats NULL as
equal to NULL and NaN as equal to NaN, which is what "identical row" means here.
Per-date reports first reduce the feed to one row per distinct reading with its
copy count, so the per-date step needs no distinct count of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.geohash import cell_index, geohash_of_index, valid_position
from geoenrich.operators.spatial import VALID_READINGS_SQL
from geoenrich.schemas import WEATHER_COLUMNS

# Largest allowed gap between a Fahrenheit reading and its Celsius reading converted, in degrees F.
UNIT_TOLERANCE_F = 0.5


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def fahrenheit_gap(f: Column, c: Column) -> Column:
    """Fahrenheit reading minus the Celsius reading converted to Fahrenheit."""
    return f - (c * 9 / 5 + 32)


def unit_mismatch(f: Column, c: Column) -> Column:
    return F.coalesce(_finite(f) & _finite(c) & (F.abs(fahrenheit_gap(f, c)) > UNIT_TOLERANCE_F), F.lit(False))


def weather_dedup(weather: DataFrame) -> DataFrame:
    """One row per distinct reading with ``n_copies``, the number of times it occurs.

    Most readings are distinct, so rows are dealt out before they are grouped: a task that
    reads a large part of a file then keeps none of its readings in memory.
    """
    return weather.repartition(*WEATHER_COLUMNS).groupBy(*WEATHER_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def weather_quality_report(weather: DataFrame) -> DataFrame:
    """Rows and problem counts per ``wthr_date``; a row can count under several problems."""
    distinct = weather_dedup(weather)
    f, c = F.col("avg_tmpr_f"), F.col("avg_tmpr_c")
    n = F.col("n_copies")

    def count_if(flag: Column) -> Column:
        return F.sum(F.when(F.coalesce(flag, F.lit(False)), n).otherwise(F.lit(0)))

    padded = F.col("month").rlike("^0[0-9]") | F.col("day").rlike("^0[0-9]")
    return distinct.groupBy("wthr_date").agg(
        F.sum(n).alias("n_rows"),
        count_if(~valid_position(F.col("lat"), F.col("lng"))).alias("n_bad_position"),
        count_if(f.isNull() | c.isNull()).alias("n_null_temp"),
        count_if(F.isnan(f) | F.isnan(c)).alias("n_nan_temp"),
        count_if(unit_mismatch(f, c)).alias("n_unit_mismatch"),
        count_if(padded).alias("n_padded"),
        F.sum(n - 1).alias("n_repeats"),
    )


def weather_unit_check(weather: DataFrame) -> DataFrame:
    """Readings whose two temperatures disagree; ``swapped`` when they fit with the units exchanged."""
    f, c = F.col("avg_tmpr_f"), F.col("avg_tmpr_c")
    return weather.where(unit_mismatch(f, c)).select(
        "lng",
        "lat",
        "wthr_date",
        "avg_tmpr_f",
        "avg_tmpr_c",
        fahrenheit_gap(f, c).alias("gap_f"),
        (F.abs(fahrenheit_gap(c, f)) <= UNIT_TOLERANCE_F).alias("swapped"),
    )


def weather_date_consistency(weather: DataFrame) -> DataFrame:
    """Each (date, year, month, day) spelling with its row count and whether the parts agree."""
    counted = weather.groupBy("wthr_date", "year", "month", "day").agg(F.count(F.lit(1)).alias("n_rows"))
    date = F.when(F.col("wthr_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("wthr_date", "yyyy-MM-dd"))
    y, m, d = (F.col(p).try_cast("int") for p in ("year", "month", "day"))
    consistent = F.coalesce(
        date.isNotNull() & (F.year(date) == y) & (F.month(date) == m) & (F.dayofmonth(date) == d), F.lit(False)
    )
    canonical = consistent & F.coalesce(
        (F.col("year") == y.cast("string")) & (F.col("month") == m.cast("string")) & (F.col("day") == d.cast("string")),
        F.lit(False),
    )
    return counted.select("wthr_date", "year", "month", "day", "n_rows", consistent.alias("consistent"), canonical.alias("canonical"))


def weather_position_conflicts(readings: DataFrame) -> DataFrame:
    """Positions with more than one distinct temperature pair on one date.

    Counting distinct pairs takes two ordinary aggregations, so a position with
    very many readings per day is reduced map-side at both levels.
    """
    pairs = readings.groupBy("lat", "lng", "wthr_date", "avg_tmpr_f", "avg_tmpr_c").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("lat", "lng", "wthr_date")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.min("avg_tmpr_c").alias("min_tmpr_c"),
            F.max("avg_tmpr_c").alias("max_tmpr_c"),
        )
        .where(F.col("n_distinct") > 1)
    )


def reading_anomalies(readings: DataFrame, min_readings: int = 5, max_deviation_c: float = 8.0) -> DataFrame:
    """Readings more than ``max_deviation_c`` from the median of their cell and date.

    The median is the mean of the lower and upper middle values, each an exact
    discrete percentile. Spark keeps these as value counts with partial
    aggregation, so a busy cell costs memory per distinct temperature, not per
    reading. The medians then join back to the readings by (cell, date).
    """
    keyed = readings.withColumn("_cell", cell_index(F.col("lat"), F.col("lng")))
    medians = (
        keyed.groupBy("_cell", "wthr_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY avg_tmpr_c)").alias("lo"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY avg_tmpr_c DESC)").alias("hi"),
        )
        .where(F.col("n") >= min_readings)
        .select("_cell", "wthr_date", ((F.col("lo") + F.col("hi")) / 2).alias("median_c"))
    )
    deviation = F.col("avg_tmpr_c") - F.col("median_c")
    return (
        keyed.join(medians, ["_cell", "wthr_date"])
        .where(F.abs(deviation) > F.lit(max_deviation_c))
        .select(
            geohash_of_index(F.col("_cell")).alias("geohash"),
            "wthr_date",
            "lng",
            "lat",
            "avg_tmpr_c",
            "median_c",
            deviation.alias("deviation_c"),
        )
    )


# Reference SQL over a table named weather.

WEATHER_DEDUP_SQL = """
SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, count(*) AS n_copies
FROM weather GROUP BY ALL
"""

WEATHER_ROWS_SQL = "SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day FROM weather"

WEATHER_DISTINCT_SQL = "SELECT DISTINCT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day FROM weather"

_FINITE_SQL = "({c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c}))"
_MISMATCH_SQL = (
    f"({_FINITE_SQL.format(c='avg_tmpr_f')} AND {_FINITE_SQL.format(c='avg_tmpr_c')} "
    "AND abs(avg_tmpr_f - (avg_tmpr_c * 9 / 5 + 32)) > 0.5)"
)

WEATHER_QUALITY_REPORT_SQL = f"""
WITH d AS ({WEATHER_DEDUP_SQL})
SELECT wthr_date, sum(n_copies) AS n_rows,
       sum(CASE WHEN coalesce(lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180, false) THEN 0 ELSE n_copies END) AS n_bad_position,
       sum(CASE WHEN avg_tmpr_f IS NULL OR avg_tmpr_c IS NULL THEN n_copies ELSE 0 END) AS n_null_temp,
       sum(CASE WHEN coalesce(isnan(avg_tmpr_f) OR isnan(avg_tmpr_c), false) THEN n_copies ELSE 0 END) AS n_nan_temp,
       sum(CASE WHEN coalesce({_MISMATCH_SQL}, false) THEN n_copies ELSE 0 END) AS n_unit_mismatch,
       sum(CASE WHEN coalesce(regexp_matches(month, '^0[0-9]') OR regexp_matches(day, '^0[0-9]'), false) THEN n_copies ELSE 0 END) AS n_padded,
       sum(n_copies - 1) AS n_repeats
FROM d GROUP BY wthr_date
"""

WEATHER_UNIT_CHECK_SQL = f"""
SELECT lng, lat, wthr_date, avg_tmpr_f, avg_tmpr_c, avg_tmpr_f - (avg_tmpr_c * 9 / 5 + 32) AS gap_f,
       abs(avg_tmpr_c - (avg_tmpr_f * 9 / 5 + 32)) <= 0.5 AS swapped
FROM weather WHERE {_MISMATCH_SQL}
"""

WEATHER_DATE_CONSISTENCY_SQL = """
WITH g AS (SELECT wthr_date, year, month, day, count(*) AS n_rows FROM weather GROUP BY ALL),
t AS (
  SELECT *, CASE WHEN regexp_matches(wthr_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(wthr_date AS DATE) END AS d,
         try_cast(year AS INTEGER) AS y, try_cast(month AS INTEGER) AS m, try_cast(day AS INTEGER) AS dd
  FROM g
)
SELECT wthr_date, year, month, day, n_rows,
       coalesce(d IS NOT NULL AND year(d) = y AND month(d) = m AND day(d) = dd, false) AS consistent,
       coalesce(d IS NOT NULL AND year(d) = y AND month(d) = m AND day(d) = dd
                AND year = CAST(y AS VARCHAR) AND month = CAST(m AS VARCHAR) AND day = CAST(dd AS VARCHAR), false) AS canonical
FROM t
"""

WEATHER_POSITION_CONFLICTS_SQL = f"""
WITH r AS ({VALID_READINGS_SQL})
SELECT lat, lng, wthr_date, count(*) AS n_rows, count(DISTINCT (avg_tmpr_f, avg_tmpr_c)) AS n_distinct,
       min(avg_tmpr_c) AS min_tmpr_c, max(avg_tmpr_c) AS max_tmpr_c
FROM r GROUP BY lat, lng, wthr_date HAVING count(DISTINCT (avg_tmpr_f, avg_tmpr_c)) > 1
"""

READING_ANOMALIES_SQL = f"""
WITH r AS ({VALID_READINGS_SQL}),
m AS (
  SELECT geohash, wthr_date, median(avg_tmpr_c) AS median_c FROM r
  GROUP BY geohash, wthr_date HAVING count(*) >= 5
)
SELECT r.geohash, r.wthr_date, r.lng, r.lat, r.avg_tmpr_c, m.median_c, r.avg_tmpr_c - m.median_c AS deviation_c
FROM r JOIN m ON r.geohash = m.geohash AND r.wthr_date = m.wthr_date
WHERE abs(r.avg_tmpr_c - m.median_c) > 8.0
"""
