"""Weather readings from Parquet, and the source's year/month/day folder layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.schemas import DATE_PARTS, conform_weather


def read_weather_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read readings from a Parquet file or folder and bind them to the weather schema.

    Partition discovery applies to folders laid out as ``year=/month=/day=``.
    """
    return conform_weather(spark.read.parquet(path))


def write_weather_partitioned(df: DataFrame, path: str) -> None:
    """Store readings partitioned by year, month and day, replacing earlier output.

    Rows are clustered by the partition columns first so that each task writes few
    files instead of one file per date it happens to hold.
    """
    (
        df.repartition(*[F.col(c) for c in DATE_PARTS])
        .write.mode("overwrite")
        .partitionBy(*DATE_PARTS)
        .parquet(path)
    )


def read_weather_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a year/month/day layout back with partition discovery (parts become integers)."""
    return spark.read.option("basePath", path).parquet(path)


# Reference SQL over a table named weather: rows per date as partition discovery reads the parts back.
WEATHER_PARTITIONED_STORE_SQL = """
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day, count(*) AS n_rows
FROM weather GROUP BY 1, 2, 3
"""
