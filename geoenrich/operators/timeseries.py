"""Day-by-day views of hotel locations: rankings, rolling means, changes and warm streaks.

A hotel location's day value is the mean temperature of its cell's valid
readings that date, so it depends on the cell alone. Every operator here works
on one row per (cell, date), where windows are partitioned by cell (at most one
row per calendar day) or by date (at most one row per cell), and joins hotel
names only at the end. No window ever holds one row per reading or per hotel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.operators.aggregates import cell_text, group_by_cell, hotel_cell_keys, reading_date
from geoenrich.operators.geocoding import PREPARED_HOTELS_SQL
from geoenrich.operators.spatial import VALID_READINGS_SQL


def cell_day_values(readings: DataFrame) -> DataFrame:
    """Mean ``avg_tmpr_c`` per (cell, wthr_date) with the date as a day number."""
    return cell_text(group_by_cell(readings, "wthr_date").agg(F.avg("avg_tmpr_c").alias("tmpr_c"))).withColumn(
        "day_no", F.unix_date(reading_date())
    )


def _with_names(cell_rows: DataFrame, prepared: DataFrame) -> DataFrame:
    return cell_rows.join(hotel_cell_keys(prepared, "name"), "geohash")


def hottest_hotels_per_day(prepared: DataFrame, readings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` warmest (name, cell) locations per date, ties at the cut included.

    A location's rank is 1 plus the number of locations strictly warmer that
    date. Locations of one cell share its value, so cells are ranked, weighted by
    their number of names, before names are joined.
    """
    names = hotel_cell_keys(prepared, "name")
    per_cell = names.groupBy("geohash").agg(F.count(F.lit(1)).alias("n_names"))
    values = cell_day_values(readings).join(per_cell, "geohash")
    as_warm = Window.partitionBy("wthr_date").orderBy(F.col("tmpr_c").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    equal = Window.partitionBy("wthr_date", "tmpr_c")
    rank = F.sum("n_names").over(as_warm) - F.sum("n_names").over(equal) + 1
    ranked = values.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
    return ranked.join(names, "geohash").select("wthr_date", "rank", "name", "geohash", "tmpr_c")


def hotel_temperature_rank_in_country(prepared: DataFrame, readings: DataFrame) -> DataFrame:
    """Dense rank of hotels within their country by the season mean temperature of their cell."""
    hotels = (
        prepared.where(F.col("country").isNotNull() & F.col("geohash").isNotNull())
        .select("id", "country", "geohash")
        .distinct()
    )
    season = cell_text(group_by_cell(readings).agg(F.avg("avg_tmpr_c").alias("season_c")))
    warmest = Window.partitionBy("country").orderBy(F.col("season_c").desc())
    cells = hotels.select("country", "geohash").distinct().join(season, "geohash")
    ranked = cells.withColumn("rank", F.dense_rank().over(warmest).cast("int"))
    return hotels.join(ranked, ["country", "geohash"]).select("country", "id", "geohash", "season_c", "rank")


def hotel_weather_rolling_7d(prepared: DataFrame, readings: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of day values over the ``days`` calendar days ending on each date."""
    w = Window.partitionBy("geohash").orderBy("day_no").rangeBetween(-(days - 1), 0)
    rolled = cell_day_values(readings).select(
        "geohash",
        "wthr_date",
        "tmpr_c",
        F.avg("tmpr_c").over(w).alias("roll7_c"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )
    return _with_names(rolled, prepared).select("name", "geohash", "wthr_date", "tmpr_c", "roll7_c", "n_days")


def hotel_weather_day_change(prepared: DataFrame, readings: DataFrame) -> DataFrame:
    """Day value minus the previous calendar day's value; NULL when that day has none."""
    w = Window.partitionBy("geohash").orderBy("day_no")
    values = cell_day_values(readings)
    changed = values.select(
        "geohash",
        "wthr_date",
        "tmpr_c",
        F.when(
            F.lag("day_no").over(w) == F.col("day_no") - 1, F.col("tmpr_c") - F.lag("tmpr_c").over(w)
        ).alias("delta_c"),
    )
    return _with_names(changed, prepared).select("name", "geohash", "wthr_date", "tmpr_c", "delta_c")


def warm_streaks(prepared: DataFrame, readings: DataFrame, threshold_c: float = 25.0) -> DataFrame:
    """Longest run of consecutive warm days per hotel location (gaps and islands).

    Warm days of a cell that are consecutive share ``day_no - row_number``, so
    each run is one group of an ordinary aggregation.
    """
    warm = cell_day_values(readings).where(F.col("tmpr_c") >= F.lit(threshold_c))
    island = F.col("day_no") - F.row_number().over(Window.partitionBy("geohash").orderBy("day_no"))
    runs = (
        warm.withColumn("island", island)
        .groupBy("geohash", "island")
        .agg(F.count(F.lit(1)).alias("length"), F.min("day_no").alias("start_no"), F.min("wthr_date").alias("start_date"))
    )
    best = runs.groupBy("geohash").agg(
        F.max(F.struct("length", (-F.col("start_no")).alias("neg_start"), "start_date")).alias("best"),
        F.sum("length").alias("n_warm_days"),
    )
    per_cell = best.select(
        "geohash",
        F.col("best.length").cast("int").alias("longest"),
        F.col("best.start_date").alias("start_date"),
        F.col("n_warm_days").cast("int").alias("n_warm_days"),
    )
    return _with_names(per_cell, prepared).select("name", "geohash", "longest", "start_date", "n_warm_days")


# Reference SQL over tables named hotels, weather and gazetteer.

_DAY_VALUES = f"""
WITH p AS ({PREPARED_HOTELS_SQL}), r AS ({VALID_READINGS_SQL}),
dv AS (
  SELECT h.name, r.geohash, r.wthr_date, avg(r.avg_tmpr_c) AS tmpr_c,
         date_diff('day', DATE '1970-01-01', CAST(r.wthr_date AS DATE)) AS dn
  FROM r JOIN (SELECT DISTINCT name, geohash FROM p) h ON r.geohash = h.geohash
  GROUP BY h.name, r.geohash, r.wthr_date
)"""

HOTTEST_HOTELS_PER_DAY_SQL = f"""
{_DAY_VALUES}
SELECT * FROM (
  SELECT wthr_date, CAST(rank() OVER (PARTITION BY wthr_date ORDER BY tmpr_c DESC) AS INTEGER) AS rank,
         name, geohash, tmpr_c
  FROM dv
) WHERE rank <= 10
"""

HOTEL_TEMPERATURE_RANK_IN_COUNTRY_SQL = f"""
WITH p AS ({PREPARED_HOTELS_SQL}), r AS ({VALID_READINGS_SQL}),
hs AS (SELECT DISTINCT id, country, geohash FROM p WHERE country IS NOT NULL AND geohash IS NOT NULL),
season AS (SELECT geohash, avg(avg_tmpr_c) AS season_c FROM r GROUP BY geohash)
SELECT country, id, hs.geohash, season_c,
       CAST(dense_rank() OVER (PARTITION BY country ORDER BY season_c DESC) AS INTEGER) AS rank
FROM hs JOIN season ON hs.geohash = season.geohash
"""

HOTEL_WEATHER_ROLLING_7D_SQL = f"""
{_DAY_VALUES}
SELECT name, geohash, wthr_date, tmpr_c,
       avg(tmpr_c) OVER w AS roll7_c, CAST(count(*) OVER w AS INTEGER) AS n_days
FROM dv
WINDOW w AS (PARTITION BY name, geohash ORDER BY dn RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

HOTEL_WEATHER_DAY_CHANGE_SQL = f"""
{_DAY_VALUES}
SELECT a.name, a.geohash, a.wthr_date, a.tmpr_c, a.tmpr_c - b.tmpr_c AS delta_c
FROM dv a LEFT JOIN dv b
  ON a.name IS NOT DISTINCT FROM b.name AND a.geohash = b.geohash AND b.dn = a.dn - 1
"""

WARM_STREAKS_SQL = f"""
{_DAY_VALUES},
warm AS (
  SELECT *, dn - row_number() OVER (PARTITION BY name, geohash ORDER BY dn) AS island
  FROM dv WHERE tmpr_c >= 25
),
runs AS (
  SELECT name, geohash, count(*) AS length, min(dn) AS start_dn, min(wthr_date) AS start_date
  FROM warm GROUP BY name, geohash, island
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name, geohash ORDER BY length DESC, start_dn) AS pick,
         sum(length) OVER (PARTITION BY name, geohash) AS n_warm
  FROM runs
)
SELECT name, geohash, CAST(length AS INTEGER) AS longest, start_date, CAST(n_warm AS INTEGER) AS n_warm_days
FROM ranked WHERE pick = 1
"""
