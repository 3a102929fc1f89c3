"""Apply the hotel change feed, read as a stream, to a stored hotel table.

The stored table has two parts: the hotel list it was first loaded from, and for
every micro-batch the last change of each id it held. The current hotels are the
list with the latest change of each id applied, by ``changed_at`` and ``seq``. So a
late change never overrides a newer one, a deletion holds against later stale
updates, and a batch costs as much as its own changes, whatever the table's size.

A stop at any moment loses nothing. A list whose load did not finish is loaded
again, and a batch that did not finish writes its own folder again. The stream's
checkpoint records which change files each batch read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoenrich.operators.changes import hotels_current, last_changes
from geoenrich.schemas import HOTEL_CHANGES_SCHEMA, HOTEL_COLUMNS
from geoenrich.storage import path_exists, read_batches, write_batch


def load_hotel_list(hotels: DataFrame, path: str) -> None:
    """Store the distinct rows of the hotel list, unless a finished load is there already."""
    if not path_exists(hotels.sparkSession, f"{path}/list/_SUCCESS"):
        hotels.select(*HOTEL_COLUMNS).distinct().write.mode("overwrite").parquet(f"{path}/list")


def current_hotels(spark: SparkSession, path: str) -> DataFrame:
    """The live rows of the stored hotel table."""
    changes = read_batches(spark, f"{path}/changes", HOTEL_CHANGES_SCHEMA)
    return hotels_current(spark.read.parquet(f"{path}/list"), changes)


def hotel_changes_stream_apply(
    spark: SparkSession,
    hotels: DataFrame,
    changes_source: str,
    table_path: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Stream change files from ``changes_source`` into the hotel table at ``table_path``.

    The table is loaded from ``hotels`` only when no finished load exists yet, so a
    restarted job continues from the stored table and its checkpoint.
    """
    load_hotel_list(hotels, table_path)
    reader = spark.readStream.schema(HOTEL_CHANGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(changes_source)

    def merge(batch: DataFrame, epoch: int) -> None:
        write_batch(last_changes(batch).select(*HOTEL_CHANGES_SCHEMA.names), f"{table_path}/changes", epoch)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return current_hotels(spark, table_path)
