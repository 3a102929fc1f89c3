"""Structured Streaming jobs over a folder of arriving weather Parquet files.

Every job records its progress in a checkpoint folder, so a stopped job resumes
where it stopped: the file source logs which files each micro-batch read, and
aggregation state is restored from the state store, so no reading is counted
twice or lost. Each micro-batch stores whole new values for the keys it changed
in a folder of its own, and the result takes each key's latest; replaying a batch
after a failure writes only its own folder again. A store belongs to one checkpoint.

The per-cell sums held in state grow with cells times days, so state is on disk. The watermark
variant bounds them by finalising each date after a lateness allowance.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich.functions.geohash import DEFAULT_PRECISION
from geoenrich.operators.aggregates import cell_sums, hotel_cell_keys, means_from_sums
from geoenrich.operators.spatial import validate_readings
from geoenrich.schemas import DATE_PARTS, RESULT_SCHEMA, WEATHER_COLUMNS, WEATHER_SCHEMA
from geoenrich.storage import cut_lineage, read_latest, write_batch

CELL_DAILY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("geohash", *DATE_PARTS)]
    + [T.StructField("n_readings", T.LongType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in ("avg_tmpr_f", "avg_tmpr_c", "avg_lng", "avg_lat")]
)


def read_weather_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Readings as a stream of the Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(WEATHER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB on the executors' disks, not in their memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _run(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def start_quarantine(stream: DataFrame, path: str, checkpoint: str, *, precision: int = DEFAULT_PRECISION, available_now: bool = True):
    """Append invalid readings with their reason to a Parquet table (exactly once, via the file sink log)."""
    invalid = validate_readings(stream, precision).where(F.col("reason").isNotNull()).drop("geohash")
    writer = invalid.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def weather_stream_cell_daily(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    precision: int = DEFAULT_PRECISION,
    available_now: bool = True,
) -> DataFrame:
    """Maintain per-cell daily counts and means in ``store``/result from a reading stream.

    Invalid readings go to ``store``/quarantine. Late readings update their date.
    Returns the stored result.
    """
    stream = read_weather_stream(spark, source, files_per_batch)
    start_quarantine(stream, f"{store}/quarantine", f"{checkpoint}/quarantine", precision=precision, available_now=available_now)
    valid = validate_readings(stream, precision).where(F.col("reason").isNull())
    sums = cell_sums(valid, DATE_PARTS, precision)
    result_path = f"{store}/result"

    def merge(batch: DataFrame, epoch: int) -> None:
        write_batch(batch.select("geohash", *DATE_PARTS, "n_readings", *means_from_sums()), result_path, epoch)

    writer = sums.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", f"{checkpoint}/cells")
    with _state_on_disk(spark):
        _run(writer, available_now)
    return read_cell_daily(spark, store)


def read_cell_daily(spark: SparkSession, store: str) -> DataFrame:
    """The stored means: for each cell and day, those of the last batch that changed them."""
    return read_latest(spark, f"{store}/result", CELL_DAILY_SCHEMA, ["geohash", *DATE_PARTS])


def hotel_weather_stream(
    spark: SparkSession,
    prepared: DataFrame,
    source: str,
    store: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    precision: int = DEFAULT_PRECISION,
    available_now: bool = True,
) -> DataFrame:
    """Keep the daily hotel weather result in ``store``/result current as readings stream in.

    State holds sums per (cell, date parts). Each micro-batch joins the cell-days it
    changed to the static (name, cell) pairs of the prepared hotels, computed once, and
    stores the resulting rows; the latest of each key equal the batch job's on the same input.
    """
    names = cut_lineage(hotel_cell_keys(prepared, "name"))
    stream = read_weather_stream(spark, source, files_per_batch)
    valid = validate_readings(stream, precision).where(F.col("reason").isNull())
    sums = cell_sums(valid, DATE_PARTS, precision)
    result_path = f"{store}/result"

    def merge(batch: DataFrame, epoch: int) -> None:
        write_batch(batch.join(names, "geohash").select(*DATE_PARTS, "name", "geohash", *means_from_sums()), result_path, epoch)

    writer = sums.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", f"{checkpoint}/daily")
    with _state_on_disk(spark):
        _run(writer, available_now)
    return read_latest(spark, result_path, RESULT_SCHEMA, [*DATE_PARTS, "name", "geohash"])


def _dedup_key(c: str, dtype) -> F.Column:
    """Key form of a column: every NaN alike and -0.0 equal to 0.0, so identical readings share a key."""
    col = F.col(c)
    if isinstance(dtype, T.DoubleType):
        return F.when(F.isnan(col), F.lit(float("nan"))).otherwise(col + F.lit(0.0)).alias(f"_k_{c}")
    return col.alias(f"_k_{c}")


def weather_stream_dedup(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Emit each distinct reading the first time it is seen, never again, across restarts.

    Seen rows are remembered in the state store of a streaming deduplication, on disk, as
    they grow with the table; the emitted rows are appended to a Parquet table through the
    exactly-once file sink.
    """
    stream = read_weather_stream(spark, source, files_per_batch)
    keyed = stream.select("*", *[_dedup_key(f.name, f.dataType) for f in WEATHER_SCHEMA.fields])
    first_seen = keyed.dropDuplicates([f"_k_{c}" for c in WEATHER_COLUMNS]).select(*WEATHER_COLUMNS)
    writer = first_seen.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    with _state_on_disk(spark):
        _run(writer, available_now)
    return spark.read.schema(WEATHER_SCHEMA).parquet(sink)


def weather_stream_watermark_daily(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    *,
    lateness: str = "2 days",
    files_per_batch: int | None = None,
    precision: int = DEFAULT_PRECISION,
    available_now: bool = True,
) -> DataFrame:
    """Per-cell daily means finalised once the watermark passes a date; later readings are dropped.

    The event time is the reading's date. Each (cell, date) is written once, in
    append mode, when no reading of that date can arrive within ``lateness`` any
    more, and its state is then removed, so state stays bounded by the open dates.
    """
    stream = read_weather_stream(spark, source, files_per_batch)
    valid = validate_readings(stream, precision).where(F.col("reason").isNull())
    timed = valid.withColumn("event_time", F.to_timestamp("wthr_date", "yyyy-MM-dd")).withWatermark("event_time", lateness)
    daily = timed.groupBy("geohash", "event_time").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("avg_tmpr_f").alias("avg_tmpr_f"),
        F.avg("avg_tmpr_c").alias("avg_tmpr_c"),
        F.avg("lng").alias("avg_lng"),
        F.avg("lat").alias("avg_lat"),
    ).select(
        "geohash",
        F.date_format("event_time", "yyyy-MM-dd").alias("wthr_date"),
        "n_readings",
        "avg_tmpr_f",
        "avg_tmpr_c",
        "avg_lng",
        "avg_lat",
    )
    writer = daily.writeStream.outputMode("append").format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    _run(writer, available_now)
    schema = "geohash string, wthr_date string, n_readings bigint, avg_tmpr_f double, avg_tmpr_c double, avg_lng double, avg_lat double"
    return spark.read.schema(schema).parquet(sink)
