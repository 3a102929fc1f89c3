"""Results that are replaced in one step: a stop at any moment leaves the earlier one whole."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from geoenrich import storage


def _ids(spark, path):
    return [row.id for row in spark.read.parquet(path).collect()]


def test_a_run_stopped_while_it_writes_leaves_the_earlier_result(spark, scratch, monkeypatch):
    path = f"{scratch}/result"
    storage.write_sorted_single_file(spark.range(5), path, ["id"])
    failing = spark.range(9).select(F.when(F.col("id") == 7, F.raise_error(F.lit("simulated stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="simulated stop"):
        storage.publish_single_file(failing, path)
    assert _ids(spark, path) == [0, 1, 2, 3, 4]

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(storage, "_replace_file", stop)
        with pytest.raises(InterruptedError):
            storage.publish_single_file(spark.range(9), path)
    assert _ids(spark, path) == [0, 1, 2, 3, 4]
    assert os.listdir(scratch) == ["result"]

    storage.write_sorted_single_file(spark.range(9).repartition(3), path, [F.desc("id")])
    assert _ids(spark, path) == list(range(8, -1, -1))
    assert [name for name in os.listdir(path) if not name.startswith(".")] == [storage.RESULT_FILE]


def test_an_empty_result_replaces_the_earlier_one(spark, scratch):
    storage.publish_single_file(spark.range(5), f"{scratch}/result/")
    found = storage.write_sorted_single_file(spark.range(0), f"{scratch}/result", ["id"])
    assert found.columns == ["id"] and found.count() == 0


def test_files_of_other_writers_are_never_mixed_with_a_result(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/other")
    with pytest.raises(storage.ForeignFilesError):
        storage.publish_single_file(spark.range(5), f"{scratch}/other")
    assert spark.read.parquet(f"{scratch}/other").count() == 3
