"""Writing job results: Parquet tables, CSV text and GeoJSON lines under shared storage."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wildrange.session import work_dir


# Parquet writers look at sizes only after 100 rows, so rows of megabytes need limits of their own.
LARGE_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1", "parquet.block.row.count.limit": "8"}


def write_table(df: DataFrame, path: str, mode: str = "overwrite", large_rows: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``; with ``large_rows``, few rows are held at once in writing and reading."""
    df.write.mode(mode).options(**LARGE_ROWS if large_rows else {}).parquet(path)


def written(spark: SparkSession, df: DataFrame, job: str, run_id: str | None = None, partition_by: str | None = None, large_rows: bool = False) -> DataFrame:
    """Write ``df`` as the job's output table and return a DataFrame reading it back.

    With ``partition_by``, each value of that column has a folder of its own.
    ``large_rows`` is for rows of megabytes, see :func:`write_table`.

    Reading back the written files also cuts the lineage: later work starts
    from the table, not from the plan that built it.
    """
    path = work_dir(spark, job, run_id)
    if partition_by:
        df.write.mode("overwrite").partitionBy(partition_by).parquet(path)
        return spark.read.schema(df.schema).parquet(path).select(df.columns)
    write_table(df, path, large_rows=large_rows)
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a completed Parquet write (its ``_SUCCESS`` marker) is at ``path``."""
    fs, _ = _fs(spark, path)
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def files_fingerprint(spark: SparkSession, df: DataFrame) -> str:
    """Digest of the files a file-based DataFrame reads: path, length and modification time of each."""
    parts = []
    for f in sorted(df.inputFiles()):
        fs, hpath = _fs(spark, f)
        status = fs.getFileStatus(hpath)
        parts.append(f"{f}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:32]


def written_once(spark: SparkSession, build: Callable[[], DataFrame], job: str, key: str) -> DataFrame:
    """A table that depends only on what ``key`` names, written on first use and read back afterwards.

    The first run writes into a hidden staging folder and renames it into
    place, so concurrent runs never read a half-written table; a run that
    loses the race removes its own staging folder and reads the winner's.
    """
    path = work_dir(spark, job, key)
    if not path_exists(spark, path):
        stage = work_dir(spark, job, f"_staging-{uuid.uuid4().hex}")
        write_table(build(), stage)
        fs, src = _fs(spark, stage)
        _, dst = _fs(spark, path)
        if fs.exists(dst) or not fs.rename(src, dst):
            fs.delete(src, True)
    return spark.read.parquet(path)
