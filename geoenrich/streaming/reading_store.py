"""A table of readings that a stream adds to, and whose many small files are merged now and then.

Every micro-batch has a folder of its own, ``batch=<number>``. Compaction writes all rows up
to a batch into ``merged=<number>``. Spark puts the file ``_SUCCESS`` into a folder in the last
step of writing it, and only folders with it count: the newest merged one and the batches after
it. So a reader gets the same rows while compaction waits, runs, is stopped or has finished, and
a batch that a restarted stream writes again is never counted twice.

Replaced folders stay, for readers that still use them. :func:`replaced_folders` lists them for
the clean-up of whoever owns the storage.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from geoenrich.schemas import WEATHER_SCHEMA
from geoenrich.storage import write_batch
from geoenrich.streaming.weather_stream import read_weather_stream


def _folders(spark: SparkSession, store: str) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
    """Complete folders, by kind and number: those that hold the table, and those replaced."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(store).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(hadoop.Path(store, "*=*/_SUCCESS")) or []
    names = [re.fullmatch(r"(batch|merged)=(\d+)", status.getPath().getParent().getName()) for status in done]
    found = sorted((name[1], int(name[2])) for name in names if name)
    last = max((number for kind, number in found if kind == "merged"), default=-1)
    used = [(kind, number) for kind, number in found if number > last or (kind, number) == ("merged", last)]
    return used, [folder for folder in found if folder not in used]


def _paths(store: str, folders: list[tuple[str, int]]) -> list[str]:
    return [f"{store}/{kind}={number}" for kind, number in folders]


def _read(spark: SparkSession, store: str, folders: list[tuple[str, int]]) -> DataFrame:
    paths = _paths(store, folders)
    return spark.read.schema(WEATHER_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], WEATHER_SCHEMA)


def read_readings(spark: SparkSession, store: str) -> DataFrame:
    """All readings stored so far, unchanged and as often as they arrived."""
    return _read(spark, store, _folders(spark, store)[0])


def replaced_folders(spark: SparkSession, store: str) -> list[str]:
    """Folders that new readers no longer use, which may be removed once older readers are done."""
    return _paths(store, _folders(spark, store)[1])


def compact_readings(spark: SparkSession, store: str) -> None:
    """Merge the files of all stored batches into few large ones, as many as their size needs.

    Run it between batches or beside the stream, but not twice at once. After a stop, run it again.
    """
    used, _ = _folders(spark, store)
    if len(used) > 1:
        last = max(number for _, number in used)
        _read(spark, store, used).hint("rebalance").write.mode("overwrite").parquet(f"{store}/merged={last}")


def store_readings_stream(spark: SparkSession, source: str, store: str, checkpoint: str, *, files_per_batch: int | None = None, compact_every: int = 100) -> DataFrame:
    """Add all readings that have arrived in ``source`` to ``store``, and return what it holds.

    Files are merged after every ``compact_every`` batches. A stopped run goes on where it stopped.
    """

    def add(rows: DataFrame, batch: int) -> None:
        write_batch(rows, store, batch)
        if (batch + 1) % compact_every == 0:
            compact_readings(rows.sparkSession, store)

    stream = read_weather_stream(spark, source, files_per_batch).writeStream.foreachBatch(add)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return read_readings(spark, store)
