"""Aggregates over valid readings and prepared hotels: the job's average and its reports.

Every report here keeps the reading side small before it meets the hotel side:
readings are first reduced per cell (and date) with partial aggregation on the
map side, and only then joined to the distinct hotel keys of each cell. A cell
holding a large share of all readings therefore costs one row per date, not one
row per reading, in every shuffle and join that follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.functions.geohash import DEFAULT_PRECISION, cell_index, geohash_of_index
from geoenrich.operators.geocoding import PREPARED_HOTELS_SQL
from geoenrich.operators.spatial import VALID_READINGS_SQL
from geoenrich.schemas import DATE_PARTS

_MEASURES = (("avg_tmpr_f", "avg_tmpr_f"), ("avg_tmpr_c", "avg_tmpr_c"), ("lng", "avg_lng"), ("lat", "avg_lat"))


def group_by_cell(readings: DataFrame, *keys, precision: int = DEFAULT_PRECISION):
    """Group valid readings by their integer cell ``_cell`` and ``keys``.

    Grouping on the packed cell index builds no string per reading; ``cell_text``
    turns ``_cell`` into geohash text once per group afterwards.
    """
    return readings.withColumn("_cell", cell_index(F.col("lat"), F.col("lng"), precision)).groupBy("_cell", *keys)


def cell_text(df: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """``df`` with its ``_cell`` column replaced, in place, by the ``geohash`` text."""
    return df.select(
        *[geohash_of_index(F.col(c), precision).alias("geohash") if c == "_cell" else F.col(c) for c in df.columns]
    )


def cell_index_sums(readings: DataFrame, keys, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Count and sums of the four measures per integer cell ``_cell`` and ``keys``."""
    return group_by_cell(readings, *keys, precision=precision).agg(
        F.count(F.lit(1)).alias("n_readings"),
        *[F.sum(src).alias(f"sum_{src}") for src, _ in _MEASURES],
    )


def cell_sums(readings: DataFrame, keys, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Count and sums of the four measures per cell and ``keys``; the mergeable form of a mean."""
    return cell_text(cell_index_sums(readings, keys, precision), precision)


def means_from_sums() -> list[Column]:
    """The four plain means from ``cell_sums`` columns, named as in the result."""
    return [(F.col(f"sum_{src}") / F.col("n_readings")).alias(dst) for src, dst in _MEASURES]


def hotel_cell_keys(prepared: DataFrame, group_col: str = "name") -> DataFrame:
    """Distinct (group value, cell) pairs of prepared hotels; a NULL group value is a group."""
    return prepared.where(F.col("geohash").isNotNull()).select(group_col, "geohash").distinct()


def daily_weather_avg(
    prepared: DataFrame,
    readings: DataFrame,
    *,
    group_col: str = "name",
    date_cols=DATE_PARTS,
) -> DataFrame:
    """Mean weather per date parts, hotel group value and cell (the job's aggregate)."""
    sums = cell_sums(readings, date_cols)
    joined = sums.join(hotel_cell_keys(prepared, group_col), "geohash", "inner")
    return joined.select(*date_cols, group_col, "geohash", *means_from_sums())


def sort_by_date(df: DataFrame, *, numeric: bool = False) -> DataFrame:
    """Global ascending sort on year, month, day: as text by default, as integers if ``numeric``."""
    if numeric:
        return df.orderBy(*[F.col(c).try_cast("int") for c in DATE_PARTS])
    return df.orderBy(*DATE_PARTS)




def reading_date(col: str = "wthr_date") -> Column:
    """The reading's date, parsed from ``yyyy-MM-dd`` text; NULL if the text is not a date."""
    return F.try_to_date(F.col(col), "yyyy-MM-dd")


def weather_cell_daily(readings: DataFrame) -> DataFrame:
    """Count and plain means of valid readings per cell and date-part text."""
    return cell_sums(readings, DATE_PARTS).select("geohash", *DATE_PARTS, "n_readings", *means_from_sums())


def weather_cell_daily_rollup(readings: DataFrame) -> DataFrame:
    """Daily counts and means of the cells of precision 1 to 3, for map tiles.

    Readings are summed per cell of precision 4 once; coarser cells add up those sums, so
    every reading weighs the same at each precision.
    """
    sums = cell_sums(readings, DATE_PARTS)
    totals = ["n_readings", *[f"sum_{src}" for src, _ in _MEASURES]]
    tiles = sums.withColumn("precision", F.explode(F.array(*[F.lit(p) for p in (1, 2, 3)])))
    coarse = F.substring(F.col("geohash"), F.lit(1), F.col("precision")).alias("geohash")
    added = tiles.groupBy(coarse, "precision", *DATE_PARTS).agg(*[F.sum(c).alias(c) for c in totals])
    return added.select("geohash", "precision", *DATE_PARTS, "n_readings", *means_from_sums())


def hotel_weather_monthly(prepared: DataFrame, readings: DataFrame) -> DataFrame:
    """Monthly means and reading days per hotel name and cell; year and month come from the date.

    Readings are reduced per cell and date, then per cell and month, before the
    join with hotel names; the day count comes from the first level for free.
    """
    per_day = cell_text(
        group_by_cell(readings, "wthr_date").agg(
            F.count(F.lit(1)).alias("n"), F.sum("avg_tmpr_f").alias("sf"), F.sum("avg_tmpr_c").alias("sc")
        )
    )
    d = reading_date()
    per_month = (
        per_day.select("geohash", F.year(d).alias("year"), F.month(d).alias("month"), "n", "sf", "sc")
        .groupBy("geohash", "year", "month")
        .agg(F.sum("n").alias("n"), F.sum("sf").alias("sf"), F.sum("sc").alias("sc"), F.count(F.lit(1)).alias("n_days"))
    )
    return per_month.join(hotel_cell_keys(prepared, "name"), "geohash").select(
        "name",
        "geohash",
        "year",
        "month",
        "n_days",
        (F.col("sf") / F.col("n")).alias("avg_tmpr_f"),
        (F.col("sc") / F.col("n")).alias("avg_tmpr_c"),
    )


def _cell_date_sums(readings: DataFrame) -> DataFrame:
    sums = group_by_cell(readings, "wthr_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("avg_tmpr_c").alias("sc"),
        F.sum("avg_tmpr_f").alias("sf"),
        F.min("avg_tmpr_c").alias("min_c"),
        F.max("avg_tmpr_c").alias("max_c"),
    )
    return cell_text(sums)


def country_daily_weather(prepared: DataFrame, readings: DataFrame) -> DataFrame:
    """Daily mean temperature over the cells holding a country's hotels; each reading once per country."""
    cells = prepared.where(F.col("country").isNotNull() & F.col("geohash").isNotNull()).select("country", "geohash").distinct()
    return (
        _cell_date_sums(readings)
        .join(cells, "geohash")
        .groupBy("country", "wthr_date")
        .agg(F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n_readings"), F.sum("sc").alias("sc"), F.sum("sf").alias("sf"))
        .select(
            "country",
            "wthr_date",
            "n_cells",
            "n_readings",
            (F.col("sc") / F.col("n_readings")).alias("avg_tmpr_c"),
            (F.col("sf") / F.col("n_readings")).alias("avg_tmpr_f"),
        )
    )


def city_weather_summary(prepared: DataFrame, readings: DataFrame) -> DataFrame:
    """Season extremes and mean of readings in the cells of each city's hotels; each reading once per city."""
    cells = (
        prepared.where(F.col("country").isNotNull() & F.col("city").isNotNull() & F.col("geohash").isNotNull())
        .select("country", "city", "geohash")
        .distinct()
    )
    per_day = (
        _cell_date_sums(readings)
        .join(cells, "geohash")
        .groupBy("country", "city", "wthr_date")
        .agg(F.sum("n").alias("n"), F.sum("sc").alias("sc"), F.min("min_c").alias("min_c"), F.max("max_c").alias("max_c"))
    )
    return (
        per_day.groupBy("country", "city")
        .agg(
            F.sum("n").alias("n_readings"),
            F.count(F.lit(1)).alias("n_days"),
            F.min("min_c").alias("min_tmpr_c"),
            F.max("max_c").alias("max_tmpr_c"),
            F.sum("sc").alias("sc"),
        )
        .select("country", "city", "n_readings", "n_days", "min_tmpr_c", "max_tmpr_c", (F.col("sc") / F.col("n_readings")).alias("avg_tmpr_c"))
    )


def weather_cube_country_month(prepared: DataFrame, readings: DataFrame) -> DataFrame:
    """Mean temperature of (reading, hotel country in its cell) pairs by country and month, with all subtotals."""
    cells = prepared.where(F.col("country").isNotNull() & F.col("geohash").isNotNull()).select("country", "geohash").distinct()
    per_month = cell_text(
        group_by_cell(readings, F.month(reading_date()).alias("month")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("avg_tmpr_c").alias("sc")
        )
    )
    return (
        per_month.join(cells, "geohash")
        .cube("country", "month")
        .agg(
            F.sum("n").alias("n_pairs"),
            F.sum("sc").alias("sc"),
            F.grouping("country").alias("gc"),
            F.grouping("month").alias("gm"),
        )
        .select(
            "country",
            "month",
            (F.col("gc") == 1).alias("all_countries"),
            (F.col("gm") == 1).alias("all_months"),
            "n_pairs",
            (F.col("sc") / F.col("n_pairs")).alias("avg_tmpr_c"),
        )
    )


def cell_hierarchy_counts(readings: DataFrame, max_precision: int = 4) -> DataFrame:
    """Reading counts and mean temperature for every geohash prefix up to ``max_precision``, plus a total.

    Readings are reduced to one row per finest cell first; the roll-up over
    prefixes then runs on that small table.
    """
    finest = readings.groupBy(F.substring("geohash", 1, max_precision).alias("cell")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("avg_tmpr_c").alias("sc")
    )
    levels = [F.substring("cell", 1, p).alias(f"p{p}") for p in range(1, max_precision + 1)]
    rolled = finest.select(*levels, "n", "sc").rollup(*[f"p{p}" for p in range(1, max_precision + 1)]).agg(
        F.sum("n").alias("n_readings"), F.sum("sc").alias("sc")
    )
    cell = F.coalesce(*[F.col(f"p{p}") for p in range(max_precision, 0, -1)], F.lit(""))
    return rolled.select(
        cell.alias("geohash"),
        F.length(cell).alias("precision"),
        "n_readings",
        (F.col("sc") / F.col("n_readings")).alias("avg_tmpr_c"),
    )


def hotels_per_cell(prepared: DataFrame) -> DataFrame:
    """How prepared hotel rows, ids and names spread over cells."""
    return (
        prepared.where(F.col("geohash").isNotNull())
        .groupBy("geohash")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            F.count_distinct("name").alias("n_names"),
            F.max(F.col("name").isNull()).alias("has_null_name"),
        )
    )


def cell_coverage(prepared: DataFrame, readings: DataFrame) -> DataFrame:
    """Per cell with hotels or readings: hotel rows, readings and reading days (0 when none)."""
    hotel_side = prepared.where(F.col("geohash").isNotNull()).groupBy("geohash").agg(F.count(F.lit(1)).alias("n_hotel_rows"))
    reading_side = cell_text(
        group_by_cell(readings, "wthr_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("_cell")
        .agg(F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_days"))
    )
    return hotel_side.join(reading_side, "geohash", "full").select(
        "geohash",
        F.coalesce("n_hotel_rows", F.lit(0)).cast("bigint").alias("n_hotel_rows"),
        F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
        F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
    )


def hotels_without_weather(prepared: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct (id, name, cell) of prepared hotels whose cell has no valid reading on any date."""
    cells_with_readings = readings.select("geohash").distinct()
    return prepared.select("id", "name", "geohash").distinct().join(cells_with_readings, "geohash", "left_anti").select(
        "id", "name", "geohash"
    )


def missing_days(prepared: DataFrame, readings: DataFrame) -> DataFrame:
    """(cell, date) pairs of hotel cells with no valid reading on a date inside the readings' span.

    The span's first and last dates are scalar subqueries, so every cell expands
    its own calendar in its own task; nothing passes through the driver.
    """
    d = reading_date()
    first_day = readings.agg(F.min(d)).scalar()
    last_day = readings.agg(F.max(d)).scalar()
    calendar = (
        prepared.where(F.col("geohash").isNotNull())
        .select("geohash")
        .distinct()
        .select("geohash", F.explode(F.sequence(first_day, last_day, F.expr("INTERVAL 1 DAY"))).alias("day"))
        .select("geohash", F.date_format("day", "yyyy-MM-dd").alias("missing_date"))
    )
    seen = readings.select("geohash", F.col("wthr_date").alias("missing_date")).distinct()
    return calendar.join(seen, ["geohash", "missing_date"], "left_anti")


# Reference SQL over tables named hotels, weather and gazetteer.

_BASE = f"WITH p AS ({PREPARED_HOTELS_SQL}), r AS ({VALID_READINGS_SQL})"

WEATHER_CELL_DAILY_ROLLUP_SQL = f"""
SELECT left(geohash, p) AS geohash, CAST(p AS INTEGER) AS precision, year, month, day, count(*) AS n_readings,
       avg(avg_tmpr_f) AS avg_tmpr_f, avg(avg_tmpr_c) AS avg_tmpr_c, avg(lng) AS avg_lng, avg(lat) AS avg_lat
FROM ({VALID_READINGS_SQL}), (VALUES (1), (2), (3)) AS tiles(p)
GROUP BY 1, 2, 3, 4, 5
"""

WEATHER_CELL_DAILY_SQL = f"""
WITH r AS ({VALID_READINGS_SQL})
SELECT geohash, year, month, day, count(*) AS n_readings, avg(avg_tmpr_f) AS avg_tmpr_f,
       avg(avg_tmpr_c) AS avg_tmpr_c, avg(lng) AS avg_lng, avg(lat) AS avg_lat
FROM r GROUP BY geohash, year, month, day
"""

HOTEL_WEATHER_MONTHLY_SQL = f"""
{_BASE}
SELECT h.name, r.geohash, CAST(year(CAST(r.wthr_date AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(r.wthr_date AS DATE)) AS INTEGER) AS month, count(DISTINCT r.wthr_date) AS n_days,
       avg(r.avg_tmpr_f) AS avg_tmpr_f, avg(r.avg_tmpr_c) AS avg_tmpr_c
FROM r JOIN (SELECT DISTINCT name, geohash FROM p) h ON r.geohash = h.geohash
GROUP BY h.name, r.geohash, 3, 4
"""

COUNTRY_DAILY_WEATHER_SQL = f"""
{_BASE}
SELECT c.country, r.wthr_date, count(DISTINCT r.geohash) AS n_cells, count(*) AS n_readings,
       avg(r.avg_tmpr_c) AS avg_tmpr_c, avg(r.avg_tmpr_f) AS avg_tmpr_f
FROM r JOIN (SELECT DISTINCT country, geohash FROM p WHERE country IS NOT NULL) c ON r.geohash = c.geohash
GROUP BY c.country, r.wthr_date
"""

CITY_WEATHER_SUMMARY_SQL = f"""
{_BASE}
SELECT c.country, c.city, count(*) AS n_readings, count(DISTINCT r.wthr_date) AS n_days,
       min(r.avg_tmpr_c) AS min_tmpr_c, max(r.avg_tmpr_c) AS max_tmpr_c, avg(r.avg_tmpr_c) AS avg_tmpr_c
FROM r JOIN (SELECT DISTINCT country, city, geohash FROM p WHERE country IS NOT NULL AND city IS NOT NULL) c
  ON r.geohash = c.geohash
GROUP BY c.country, c.city
"""

WEATHER_CUBE_COUNTRY_MONTH_SQL = f"""
{_BASE},
pairs AS (
  SELECT c.country, CAST(month(CAST(r.wthr_date AS DATE)) AS INTEGER) AS month, r.avg_tmpr_c
  FROM r JOIN (SELECT DISTINCT country, geohash FROM p WHERE country IS NOT NULL) c ON r.geohash = c.geohash
)
SELECT country, month, GROUPING(country) = 1 AS all_countries, GROUPING(month) = 1 AS all_months,
       count(*) AS n_pairs, avg(avg_tmpr_c) AS avg_tmpr_c
FROM pairs GROUP BY CUBE (country, month)
"""

CELL_HIERARCHY_COUNTS_SQL = f"""
WITH r AS ({VALID_READINGS_SQL})
SELECT substr(geohash, 1, p) AS geohash, p AS precision, count(*) AS n_readings, avg(avg_tmpr_c) AS avg_tmpr_c
FROM r, (VALUES (1), (2), (3), (4)) AS levels(p)
GROUP BY 1, 2
UNION ALL
SELECT '' AS geohash, 0 AS precision, count(*) AS n_readings, avg(avg_tmpr_c) AS avg_tmpr_c FROM r
"""

HOTELS_PER_CELL_SQL = f"""
WITH p AS ({PREPARED_HOTELS_SQL})
SELECT geohash, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(DISTINCT name) AS n_names,
       bool_or(name IS NULL) AS has_null_name
FROM p WHERE geohash IS NOT NULL GROUP BY geohash
"""

CELL_COVERAGE_SQL = f"""
{_BASE},
h AS (SELECT geohash, count(*) AS n_hotel_rows FROM p WHERE geohash IS NOT NULL GROUP BY geohash),
w AS (SELECT geohash, count(*) AS n_readings, count(DISTINCT wthr_date) AS n_days FROM r GROUP BY geohash)
SELECT coalesce(h.geohash, w.geohash) AS geohash, coalesce(n_hotel_rows, 0) AS n_hotel_rows,
       coalesce(n_readings, 0) AS n_readings, coalesce(n_days, 0) AS n_days
FROM h FULL OUTER JOIN w ON h.geohash = w.geohash
"""

HOTELS_WITHOUT_WEATHER_SQL = f"""
{_BASE}
SELECT DISTINCT id, name, geohash FROM p
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.geohash = p.geohash)
"""

MISSING_DAYS_SQL = f"""
{_BASE},
span AS (SELECT min(CAST(wthr_date AS DATE)) AS lo, max(CAST(wthr_date AS DATE)) AS hi FROM r),
days AS (SELECT strftime(d, '%Y-%m-%d') AS day FROM span, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t(d)),
cells AS (SELECT DISTINCT geohash FROM p WHERE geohash IS NOT NULL)
SELECT c.geohash, d.day AS missing_date FROM cells c, days d
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.geohash = c.geohash AND r.wthr_date = d.day)
"""
