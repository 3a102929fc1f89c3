"""Keep the daily hotel weather result current as batches of readings arrive.

Two tables live under one store folder, both partitioned by the readings' date
parts (as text):

* ``cell_sums`` — for every batch received, the count and measure sums of its
  valid readings per (cell, date parts), also partitioned by batch id, so that
  loading a batch again overwrites its own rows instead of adding copies;
* ``result`` — the daily result, one partition per (year, month, day).

Sums merge by addition, so the store never keeps readings: it grows with cells
times dates per batch, not with the readings. For each batch, the dates it holds
are recomputed by adding the sums of all batches for those dates (a semi-join on
the date parts prunes the other partitions), and their result partitions are
replaced whole; other dates are untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich.functions.geohash import DEFAULT_PRECISION
from geoenrich.operators.aggregates import cell_sums, hotel_cell_keys, means_from_sums
from geoenrich.operators.spatial import valid_readings
from geoenrich.schemas import DATE_PARTS, RESULT_COLUMNS, RESULT_SCHEMA
from geoenrich.storage import path_exists, read_with_schema, replace_partitions

_SUM_COLUMNS = ("sum_avg_tmpr_f", "sum_avg_tmpr_c", "sum_lng", "sum_lat")

CELL_SUMS_SCHEMA = T.StructType(
    [T.StructField("geohash", T.StringType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in DATE_PARTS]
    + [T.StructField("n_readings", T.LongType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in _SUM_COLUMNS]
    + [T.StructField("batch_id", T.StringType(), True)]
)


def stored_cell_sums(spark: SparkSession, store: str) -> DataFrame:
    """Per-batch cell sums received so far."""
    return read_with_schema(spark, f"{store}/cell_sums", CELL_SUMS_SCHEMA)


def stored_result(spark: SparkSession, store: str) -> DataFrame:
    """The maintained daily result."""
    if not path_exists(spark, f"{store}/result"):
        return spark.createDataFrame([], RESULT_SCHEMA)
    return read_with_schema(spark, f"{store}/result", RESULT_SCHEMA).select(*RESULT_COLUMNS)


def merge_daily_batch(
    spark: SparkSession,
    prepared: DataFrame,
    batch: DataFrame,
    store: str,
    batch_id: str,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Record one batch of readings and replace the result rows of every date it holds.

    ``batch_id`` names the batch; loading the same batch again under the same id
    changes nothing.
    """
    sums = cell_sums(valid_readings(batch, precision), DATE_PARTS, precision).withColumn("batch_id", F.lit(batch_id))
    replace_partitions(sums, f"{store}/cell_sums", [*DATE_PARTS, "batch_id"])
    received = stored_cell_sums(spark, store)
    touched = received.where(F.col("batch_id") == F.lit(batch_id)).select(*DATE_PARTS).distinct()
    totals = (
        received.join(touched, list(DATE_PARTS), "left_semi")
        .groupBy("geohash", *DATE_PARTS)
        .agg(F.sum("n_readings").alias("n_readings"), *[F.sum(c).alias(c) for c in _SUM_COLUMNS])
    )
    fresh = totals.join(hotel_cell_keys(prepared, "name"), "geohash").select(
        *DATE_PARTS, "name", "geohash", *means_from_sums()
    )
    replace_partitions(fresh.select(*RESULT_COLUMNS), f"{store}/result", DATE_PARTS)
    return stored_result(spark, store)
