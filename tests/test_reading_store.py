"""Merging the files of a streamed table: stops at any moment change no row. All readings are made up."""

from __future__ import annotations

import pytest

from geoenrich.schemas import WEATHER_SCHEMA
from geoenrich.streaming import reading_store
from geoenrich.streaming.reading_store import compact_readings, read_readings, replaced_folders, store_readings_stream


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_stops_of_stream_and_compaction_lose_and_repeat_nothing(spark, scratch, monkeypatch):
    source, store, checkpoint = (f"{scratch}/{name}" for name in ("source", "store", "checkpoint"))
    odd = [(9.0, 50.0, None, float("nan"), "2026-08-01", "2026", "08", "1 ")] * 2
    deliver = lambda k: spark.createDataFrame([(float(k), 95.5, 50.0, 10.0, "2026-08-01", "2026", "8", "1"), *odd], WEATHER_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    stored = lambda every=3: store_readings_stream(spark, source, store, checkpoint, files_per_batch=1, compact_every=every)
    assert read_readings(spark, store).count() == 0
    for k in range(5):
        deliver(k)

    def stop(*_):
        raise InterruptedError("simulated stop")

    # The stream stops after its third batch is stored and before Spark notes that it is done.
    with monkeypatch.context() as patched:
        patched.setattr(reading_store, "compact_readings", stop)
        with pytest.raises(Exception, match="simulated stop"):
            stored()
    assert read_readings(spark, store).count() == 9
    assert _rows(stored()) == _rows(spark.read.parquet(source))

    # A compaction stopped part way leaves a folder without the mark of a finished one.
    spark.createDataFrame(odd, WEATHER_SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/merged=4")
    assert _rows(read_readings(spark, store)) == _rows(spark.read.parquet(source))
    before = read_readings(spark, store)
    compact_readings(spark, store)
    compact_readings(spark, store)
    assert _rows(before) == _rows(read_readings(spark, store)) == _rows(spark.read.parquet(source))
    assert len(read_readings(spark, store).inputFiles()) == 1 and len(replaced_folders(spark, store)) == 6
    deliver(9)
    assert _rows(stored()) == _rows(spark.read.parquet(source))
