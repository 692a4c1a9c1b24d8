"""Tables written once per input version, and the fingerprint that names the version."""

from __future__ import annotations

import os
import uuid

from pyarrow.parquet import ParquetFile
from pyspark.sql import functions as F

from wildrange.sinks import files_fingerprint, written, written_once


def test_written_once_builds_on_first_use_only(spark):
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    key = uuid.uuid4().hex
    first = written_once(spark, build, "once_test", key)
    again = written_once(spark, build, "once_test", key)
    assert len(calls) == 1
    assert sorted(r.id for r in first.collect()) == sorted(r.id for r in again.collect()) == list(range(5))


def test_fingerprint_changes_with_the_files(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    spark.range(3).write.parquet(path)
    before = files_fingerprint(spark, spark.read.parquet(path))
    assert before == files_fingerprint(spark, spark.read.parquet(path))
    spark.range(4).repartition(2).write.mode("overwrite").parquet(path)
    assert files_fingerprint(spark, spark.read.parquet(path)) != before


def test_large_rows_are_written_a_few_at_a_time(spark):
    rows = spark.range(40).repartition(1).select("id", F.repeat(F.lit("word "), 40_000).alias("body"))
    table = written(spark, rows, "large_rows_test", large_rows=True)
    (file,) = table.inputFiles()
    parts = ParquetFile(file.removeprefix("file://")).metadata
    assert [parts.row_group(i).num_rows for i in range(parts.num_row_groups)] == [8] * 5
    assert table.where(F.length("body") == 200_000).count() == 40
