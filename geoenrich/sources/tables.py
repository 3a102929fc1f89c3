"""Named input tables in one folder: ``<folder>/<name>.parquet``, a file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoenrich.schemas import conform_gazetteer, conform_hotel_changes, conform_hotels, conform_weather


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored hotel list, bound to the hotel schema."""
    return conform_hotels(read_table(spark, data_dir, "hotels"))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_weather(read_table(spark, data_dir, "weather"))


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_gazetteer(read_table(spark, data_dir, "gazetteer"))


def hotel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_hotel_changes(read_table(spark, data_dir, "hotel_changes"))
