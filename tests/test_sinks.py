"""Committed tables: stopped writes, replaced partitions, drifting columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bursar.sources import sinks


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_stopped_write_leaves_the_old_table(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/t"
    assert sinks.overwrite_table(spark.range(3), path).rows == 3
    with pytest.raises(Exception, match="stopped"):
        sinks.overwrite_table(spark.range(9).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id")), path)
    assert rows(sinks.read_table(spark, path)) == [(0,), (1,), (2,)]

    def stopped(*_):
        raise OSError("stopped before the commit")

    monkeypatch.setattr(sinks, "_commit", stopped)
    with pytest.raises(OSError):
        sinks.append_table(spark.range(5), path)
    assert rows(sinks.read_table(spark, path)) == [(0,), (1,), (2,)]


def test_a_table_can_be_replaced_by_its_own_rows_while_it_is_read(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    sinks.overwrite_table(spark.range(4), path)
    before = sinks.read_table(spark, path)
    written = sinks.overwrite_table(before.where("id > 1"), path)
    assert (written.rows, written.files > 0, written.bytes > 0) == (2, True, True)
    assert rows(before) == [(0,), (1,), (2,), (3,)]
    assert rows(sinks.read_table(spark, path)) == [(2,), (3,)]


def test_partitions_are_replaced_also_by_nothing_and_columns_unite_by_name(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    first = spark.createDataFrame([("a", "2023-2024"), ("b", "2024-2025"), ("c", None)], "x string, year string")
    sinks.overwrite_table(first, path, ["year"])
    more = spark.createDataFrame([(5, "2024-2025")], "y int, year string")
    sinks.overwrite_table(more, path, ["year"], [{"year": "2024-2025"}])
    assert sinks.read_table(spark, path).columns == ["x", "year", "y"]
    assert rows(sinks.read_table(spark, path)) == sorted([("a", "2023-2024", None), (None, "2024-2025", 5), ("c", None, None)], key=str)
    sinks.overwrite_table(more.where("false"), path, ["year"], [{"year": "2024-2025"}])
    assert rows(sinks.read_table(spark, path, partitions=[{"year": None}])) == [("c", None, None)]
    assert rows(sinks.read_table(spark, path, partitions=[{"year": "2024-2025"}])) == []
    assert sinks.read_table(spark, path).count() == 2


def test_partitions_of_a_write_are_known_without_reading_it(spark, scratch_dir):
    # Made-up years: an empty one shares the folder of the missing one, and one needs escapes in a folder's name.
    df = spark.createDataFrame([("a", "2024-2025"), ("b", "2024-2025"), ("c", None), ("d", ""), ("e", "24/25 %=")], "v string, year string")
    written = sinks.append_table(df, f"{scratch_dir}/t", ["year"])
    stored = sinks.partitions_of(sinks.read_table(spark, f"{scratch_dir}/t"), ["year"])
    spark.sparkContext.setJobGroup("folders", "partitions of a write")
    try:
        found = sinks.partitions_of(written, ["year"])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(str, found)) == sorted(map(str, stored)) and len(found) == 3
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("folders")
    assert sinks.partitions_of(sinks.append_table(df.limit(0), f"{scratch_dir}/t", ["year"]), ["year"]) == []
    assert sinks.Written.total([written, written])[:2] == (10, 2 * written.files)


def test_a_table_never_written(spark, scratch_dir):
    assert not sinks.table_exists(spark, f"{scratch_dir}/t")
    assert sinks.read_table(spark, f"{scratch_dir}/t", "a int").columns == ["a"]
    with pytest.raises(FileNotFoundError):
        sinks.read_table(spark, f"{scratch_dir}/t")
