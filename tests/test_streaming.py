"""Streaming jobs on small files written here, one file per micro-batch, in delivery order.

All readings are made up for the tests.
"""

from __future__ import annotations

import time
from datetime import datetime
from pathlib import Path

import pytest

from geoenrich.schemas import HOTEL_CHANGES_SCHEMA, HOTEL_COLUMNS, WEATHER_SCHEMA
from geoenrich.streaming import changes_stream, weather_stream
from geoenrich.streaming.weather_stream import weather_stream_cell_daily, weather_stream_dedup, weather_stream_watermark_daily

LAT, LNG = 37.754154, -100.040754


def _reading(day: int, c: float, lat: float = LAT):
    return (LNG, lat, c * 1.8 + 32, c, f"2026-08-{day:02d}", "2026", "8", str(day))


def _deliver(spark, folder: str, files):
    """Write each list of readings as its own file, oldest first, so the stream reads them in order."""
    for rows in files:
        spark.createDataFrame(rows, WEATHER_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def test_watermark_finalises_old_dates_and_drops_rows_beyond_the_allowance(spark, scratch):
    files = [[_reading(d, 10.0 + d)] for d in range(1, 5)]
    # Late by one day after day 4 arrived: inside the two-day allowance, so it counts.
    files.append([_reading(3, 30.0)])
    files += [[_reading(d, 10.0 + d)] for d in range(5, 9)]
    # Day 1 again after day 8: beyond the allowance, so it is dropped.
    files.append([_reading(1, 99.0)])
    _deliver(spark, f"{scratch}/source", files)
    out = weather_stream_watermark_daily(
        spark, f"{scratch}/source", f"{scratch}/sink", f"{scratch}/checkpoint", lateness="2 days", files_per_batch=1
    )
    rows = {r.wthr_date: r for r in out.collect()}
    assert len(rows) == out.count()
    assert {"2026-08-01", "2026-08-02", "2026-08-03", "2026-08-04"} <= set(rows)
    assert not {"2026-08-07", "2026-08-08"} & set(rows)
    assert rows["2026-08-01"].n_readings == 1
    assert rows["2026-08-01"].avg_tmpr_c == pytest.approx(11.0)
    assert rows["2026-08-03"].n_readings == 2
    assert rows["2026-08-03"].avg_tmpr_c == pytest.approx((13.0 + 30.0) / 2)


def test_dedup_emits_each_distinct_reading_once_across_a_restart(spark, scratch):
    nan = float("nan")
    first = [_reading(1, 10.0), _reading(1, 10.0), (LNG, LAT, nan, nan, "2026-08-02", "2026", "8", "2")]
    second = [_reading(1, 10.0), (LNG, LAT, nan, nan, "2026-08-02", "2026", "8", "2"), _reading(2, 12.0)]
    _deliver(spark, f"{scratch}/source", [first])
    weather_stream_dedup(spark, f"{scratch}/source", f"{scratch}/sink", f"{scratch}/checkpoint", files_per_batch=1)
    _deliver(spark, f"{scratch}/source", [second])
    out = weather_stream_dedup(spark, f"{scratch}/source", f"{scratch}/sink", f"{scratch}/checkpoint", files_per_batch=1)
    got = sorted(repr(tuple(r)) for r in out.collect())
    want = sorted(repr(r) for r in [_reading(1, 10.0), (LNG, LAT, nan, nan, "2026-08-02", "2026", "8", "2"), _reading(2, 12.0)])
    assert got == want


def _stop_while_writing(monkeypatch, module, at_batch: int):
    """Make a stream fail after it stored half of one batch, as if its machine had stopped."""
    write = module.write_batch

    def stopping(rows, store, batch):
        write(rows.limit(1) if batch == at_batch else rows, store, batch)
        if batch == at_batch:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(module, "write_batch", stopping)


def test_hotel_table_survives_stops_in_its_load_and_in_a_batch(spark, scratch, monkeypatch):
    hotel = lambda k, name: (str(k), name, "XX", "Town", "Road 1", "1.0", "2.0")
    change = lambda seq, k, op, name: (seq, str(k), op, datetime(2026, 8, seq), *hotel(k, name)[1:])
    hotels = spark.createDataFrame([hotel(k, f"h{k}") for k in range(6)], ", ".join(f"{c} string" for c in HOTEL_COLUMNS))
    for rows in ([change(1, 0, "U", "a"), change(5, 1, "D", None)], [change(3, 1, "U", "late"), change(4, 2, "U", "b")], [change(6, 9, "I", "new")]):
        spark.createDataFrame(rows, HOTEL_CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        time.sleep(0.05)
    # A load that stopped part way leaves data files but no mark of success.
    hotels.limit(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/table/list")
    run = lambda: changes_stream.hotel_changes_stream_apply(
        spark, hotels, f"{scratch}/source", f"{scratch}/table", f"{scratch}/checkpoint", files_per_batch=1
    )
    with monkeypatch.context() as patch:
        _stop_while_writing(patch, changes_stream, 1)
        with pytest.raises(Exception, match="stopped for the test"):
            run()
    for _ in range(2):
        assert sorted((r.id, r.name) for r in run().collect()) == [("0", "a"), ("2", "b"), ("3", "h3"), ("4", "h4"), ("5", "h5"), ("9", "new")]


def test_cell_means_survive_a_stop_in_a_batch(spark, scratch, monkeypatch):
    _deliver(spark, f"{scratch}/source", [[_reading(1, 10.0), _reading(2, 5.0)], [_reading(1, 20.0), _reading(2, 7.0)], [_reading(3, 1.0)]])
    run = lambda: weather_stream_cell_daily(spark, f"{scratch}/source", f"{scratch}/store", f"{scratch}/checkpoint", files_per_batch=1)
    with monkeypatch.context() as patch:
        _stop_while_writing(patch, weather_stream, 1)
        with pytest.raises(Exception, match="stopped for the test"):
            run()
    assert sorted((r.day, r.n_readings, round(r.avg_tmpr_c, 6)) for r in run().collect()) == [("1", 2, 15.0), ("2", 2, 6.0), ("3", 1, 1.0)]


def test_seen_readings_are_remembered_on_disk(spark, scratch):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    _deliver(spark, f"{scratch}/source", [[_reading(1, 10.0)]])
    weather_stream_dedup(spark, f"{scratch}/source", f"{scratch}/sink", f"{scratch}/checkpoint")
    assert "RocksDBStateStoreProvider" in Path(f"{scratch}/checkpoint/offsets/0").read_text()
    assert spark.conf.get(provider) == before


def test_daily_sums_are_kept_on_disk_and_stored_rows_dealt_out_before_sorting(spark, scratch):
    _deliver(spark, f"{scratch}/source", [[_reading(1, 10.0)]])
    cells = weather_stream_cell_daily(spark, f"{scratch}/source", f"{scratch}/cells", f"{scratch}/checkpoint")
    hotels = cells.selectExpr("'Inn' AS name", "geohash")
    rows = weather_stream.hotel_weather_stream(spark, hotels, f"{scratch}/source", f"{scratch}/hotels", f"{scratch}/checkpoint")
    assert [(r.name, r.day) for r in rows.collect()] == [("Inn", "1")]
    for job in ("cells", "daily"):
        assert "RocksDBStateStoreProvider" in Path(f"{scratch}/checkpoint/{job}/offsets/0").read_text()
    for stored in (cells, rows):
        assert "Sort" not in stored._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
