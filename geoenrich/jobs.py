"""Runnable jobs over a folder of input tables.

Each job takes a session and a folder holding ``hotels``, ``weather``,
``gazetteer`` and ``hotel_changes`` as Parquet (``<folder>/<name>.parquet``,
a file or a folder), and returns its result as a DataFrame. Jobs that store a
table write it to ``out_dir``, replacing the previous output there, or, without
one, to a fresh folder of this run under ``<spark.checkpoint.dir>/geoenrich``;
they return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.operators import (
    aggregates,
    changes,
    cleaning,
    entities,
    gapfill,
    geocoding,
    proximity,
    quality,
    sketches,
    spatial,
    spells,
    timeseries,
)
from geoenrich.plans import hotel_weather
from geoenrich.schemas import DATE_PARTS, HOTEL_COLUMNS
from geoenrich.sources import tables
from geoenrich.sources.weather import read_weather_partitioned, write_weather_partitioned
from geoenrich.storage import new_work_dir, write_sorted_single_file


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir``, or a fresh folder for this run, so a DataFrame returned by an
    earlier run never loses its files to a later one."""
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, job)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def prepared_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.prepare_hotels(tables.hotels(spark, data_dir), tables.gazetteer(spark, data_dir))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings with their precision-4 cell."""
    return spatial.valid_readings(tables.weather(spark, data_dir))


# Hotel cleaning and geocoding.


def drop_null_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_null_coords(tables.hotels(spark, data_dir)).select(*HOTEL_COLUMNS)


def drop_na_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_na_coords(tables.hotels(spark, data_dir)).select(*HOTEL_COLUMNS)


def parse_hotel_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_hotel_coords(tables.hotels(spark, data_dir)).select("id", "lat", "lng")


def hotel_coords_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the hotel rows whose stored coordinates are unusable."""
    found = cleaning.hotel_coords_quarantine(tables.hotels(spark, data_dir))
    return _write_table(found, _out(spark, "hotel_coords_quarantine", out_dir))


def geocode_lookup_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the best geocoder answer per request."""
    lookup = geocoding.geocode_lookup_table(tables.gazetteer(spark, data_dir))
    return _write_table(lookup, _out(spark, "geocode_lookup_table", out_dir))


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.geocode_addresses(tables.hotels(spark, data_dir), tables.gazetteer(spark, data_dir))


def keep_geocodable(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.keep_geocodable(tables.hotels(spark, data_dir), tables.gazetteer(spark, data_dir)).select(*HOTEL_COLUMNS)


def correct_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.correct_coords(tables.hotels(spark, data_dir), tables.gazetteer(spark, data_dir))


def hotels_prepared(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the prepared hotel table: cleaned, geocoded, with precision-4 cells."""
    return _write_table(prepared_hotels(spark, data_dir), _out(spark, "hotels_prepared", out_dir))


def geocode_pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.geocode_pending_requests(tables.hotels(spark, data_dir), tables.gazetteer(spark, data_dir))


def geocode_refresh_requests(spark: SparkSession, data_dir: str, max_age_days: int = 30) -> DataFrame:
    calls = tables.read_table(spark, data_dir, "geocode_calls")
    return geocoding.geocode_refresh_requests(tables.hotels(spark, data_dir), calls, max_age_days)


def geocode_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.geocode_misses(tables.hotels(spark, data_dir), tables.gazetteer(spark, data_dir))


def geocode_miss_suggestions(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    return geocoding.geocode_miss_suggestions(tables.hotels(spark, data_dir), tables.gazetteer(spark, data_dir), max_edits)


def gazetteer_conflicts(spark: SparkSession, data_dir: str, min_km: float = 5.0) -> DataFrame:
    return geocoding.gazetteer_conflicts(tables.gazetteer(spark, data_dir), min_km)


def coord_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.coord_drift(tables.hotels(spark, data_dir), tables.gazetteer(spark, data_dir))


# Spatial keys and joins.


def geohash_hotels(spark: SparkSession, data_dir: str, precision: int = 4) -> DataFrame:
    return spatial.geohash_hotels(tables.hotels(spark, data_dir), precision)


def geohash_weather(spark: SparkSession, data_dir: str, precision: int = 4, out_dir: str | None = None) -> DataFrame:
    """Cells of all readings; readings with an invalid position are also written to a quarantine table."""
    weather = tables.weather(spark, data_dir)
    spatial.invalid_positions(weather).write.mode("overwrite").parquet(_out(spark, "geohash_weather", out_dir) + "/quarantine")
    return spatial.geohash_weather(weather, precision)


def weather_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid readings with their cell, and invalid ones with a reason; return the valid table."""
    out = _out(spark, "weather_ingest", out_dir)
    weather = tables.weather(spark, data_dir)
    spatial.quarantined_readings(weather).write.mode("overwrite").parquet(f"{out}/quarantine")
    return _write_table(spatial.valid_readings(weather), f"{out}/valid")


def weather_hotel_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.geohash_left_join(readings(spark, data_dir), prepared_hotels(spark, data_dir))


def weather_hotel_matched_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.geohash_matched_join(readings(spark, data_dir), prepared_hotels(spark, data_dir))


# The daily job's variants over stored tables.


def hotel_weather_daily_numeric(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily result with integer date parts, sorted by calendar date into one file; bad parts quarantined."""
    out = _out(spark, "hotel_weather_daily_numeric", out_dir)
    weather = tables.weather(spark, data_dir)
    hotel_weather.numeric_date_quarantine(weather).write.mode("overwrite").parquet(f"{out}/quarantine")
    result = hotel_weather.hotel_weather_daily_numeric(prepared_hotels(spark, data_dir), spatial.valid_readings(weather))
    return write_sorted_single_file(result, f"{out}/result", DATE_PARTS)


def hotel_weather_daily_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_weather.hotel_weather_daily_by_id(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def hotel_weather_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather around each hotel where it stood on that day."""
    history = changes.hotels_history(tables.hotels(spark, data_dir), tables.hotel_changes(spark, data_dir))
    return hotel_weather.hotel_weather_as_of(history, tables.gazetteer(spark, data_dir), readings(spark, data_dir))


def hotel_weather_daily_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_weather.hotel_weather_daily_normalized(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def hotel_weather_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily result where hotels with missing coordinates are geocoded instead of dropped."""
    repaired = geocoding.prepare_hotels(tables.hotels(spark, data_dir), tables.gazetteer(spark, data_dir), drop_missing=False)
    return hotel_weather.hotel_weather_daily(repaired, readings(spark, data_dir))


def hotel_weather_daily_current(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily job on the hotel list after merging the change feed, as one sorted file."""
    current = changes.hotels_current(tables.hotels(spark, data_dir), tables.hotel_changes(spark, data_dir))
    prepared = geocoding.prepare_hotels(current, tables.gazetteer(spark, data_dir))
    result = hotel_weather.hotel_weather_daily(prepared, readings(spark, data_dir))
    return write_sorted_single_file(result, _out(spark, "hotel_weather_daily_current", out_dir), DATE_PARTS)


def weather_partitioned_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store readings by year/month/day folders, read them back with discovery, count per partition."""
    path = _out(spark, "weather_partitioned_store", out_dir)
    write_weather_partitioned(tables.weather(spark, data_dir), path)
    back = read_weather_partitioned(spark, path)
    return back.groupBy(*DATE_PARTS).agg(F.count(F.lit(1)).alias("n_rows"))


# Reports over prepared hotels and valid readings.


def weather_cell_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.weather_cell_daily(readings(spark, data_dir))


def weather_cell_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.weather_cell_daily_rollup(readings(spark, data_dir))


def hotel_weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.hotel_weather_monthly(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def country_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.country_daily_weather(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def city_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.city_weather_summary(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def weather_cube_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.weather_cube_country_month(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def cell_hierarchy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.cell_hierarchy_counts(readings(spark, data_dir))


def hotels_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.hotels_per_cell(prepared_hotels(spark, data_dir))


def cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.cell_coverage(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def hotels_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.hotels_without_weather(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.missing_days(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def hottest_hotels_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.hottest_hotels_per_day(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def hotel_temperature_rank_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.hotel_temperature_rank_in_country(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def hotel_weather_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.hotel_weather_rolling_7d(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def hotel_weather_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.hotel_weather_day_change(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def warm_streaks(spark: SparkSession, data_dir: str, threshold_c: float = 25.0) -> DataFrame:
    return timeseries.warm_streaks(prepared_hotels(spark, data_dir), readings(spark, data_dir), threshold_c)


def regional_warm_spells(spark: SparkSession, data_dir: str, threshold_c: float = 25.0) -> DataFrame:
    return spells.regional_warm_spells(prepared_hotels(spark, data_dir), readings(spark, data_dir), threshold_c)


# Sketches and samples.


def approx_hotels_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_hotels_per_cell(prepared_hotels(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_temperature_quantiles(readings(spark, data_dir))


def approx_heavy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_cells(readings(spark, data_dir))


def weather_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return sketches.weather_sample(tables.weather(spark, data_dir), fraction, seed)


# Weather feed checks.


def weather_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.weather_dedup(tables.weather(spark, data_dir))


def weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.weather_quality_report(tables.weather(spark, data_dir))


def weather_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.weather_unit_check(tables.weather(spark, data_dir))


def weather_date_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.weather_date_consistency(tables.weather(spark, data_dir))


def weather_position_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.weather_position_conflicts(readings(spark, data_dir))


def reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_anomalies(readings(spark, data_dir))


# The hotel change feed.


def hotels_current(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the hotel list with the change feed merged in by id."""
    current = changes.hotels_current(tables.hotels(spark, data_dir), tables.hotel_changes(spark, data_dir))
    return _write_table(current, _out(spark, "hotels_current", out_dir))


def hotels_latest_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.hotels_latest_capture(tables.read_table(spark, data_dir, "hotel_captures"))


def hotels_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return every hotel version with its validity interval."""
    history = changes.hotels_history(tables.hotels(spark, data_dir), tables.hotel_changes(spark, data_dir))
    return _write_table(history, _out(spark, "hotels_history", out_dir))


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.late_changes(tables.hotel_changes(spark, data_dir))


def hotel_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.hotel_change_counts(tables.hotel_changes(spark, data_dir))


# Distance and neighbourhood matching.


def hotel_weather_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return proximity.hotel_weather_neighbors(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def hotel_nearest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return proximity.hotel_nearest_reading(prepared_hotels(spark, data_dir), readings(spark, data_dir))


def hotel_weather_radius(spark: SparkSession, data_dir: str, radius_km: float = 25.0) -> DataFrame:
    return proximity.hotel_weather_radius(prepared_hotels(spark, data_dir), readings(spark, data_dir), radius_km)


def hotel_weather_idw(spark: SparkSession, data_dir: str) -> DataFrame:
    return proximity.hotel_weather_idw(prepared_hotels(spark, data_dir), readings(spark, data_dir))


# Hotel identity and cell layout.


def adaptive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.adaptive_cells(prepared_hotels(spark, data_dir))


def hotel_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.hotel_entity_clusters(tables.hotels(spark, data_dir))


def hotel_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.hotel_duplicates(tables.hotels(spark, data_dir))


def chain_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.chain_sizes(tables.hotels(spark, data_dir))


# Estimating weather where there is none.


def temperature_gap_fill_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the temperature model, store it, and write and return estimates for missing hotel cell days.

    The model goes to ``<out>/model`` (Spark ML format) and the estimates to
    ``<out>/estimates``; both replace earlier output.
    """
    out = _out(spark, "temperature_gap_fill_model", out_dir)
    model, estimates = gapfill.temperature_gap_fill(prepared_hotels(spark, data_dir), readings(spark, data_dir))
    model.write().overwrite().save(f"{out}/model")
    return _write_table(estimates, f"{out}/estimates")


def hotel_weather_daily_filled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the daily result with estimated rows for hotel cell days without readings."""
    filled = hotel_weather.hotel_weather_daily_filled(prepared_hotels(spark, data_dir), readings(spark, data_dir))
    return _write_table(filled, _out(spark, "hotel_weather_daily_filled", out_dir))
