"""CSV export with a row index, written as one headed CSV file set.

Rows are sorted on the requested keys and then on every remaining column,
so the order is total up to identical rows. The row index is assigned
without a single-partition window: after the range-partitioned sort each row
gets ``monotonically_increasing_id`` (partition number in the high bits,
position in the low bits), the result is written once so that later reads
see the same rows, and a small table of partition offsets turns partition
and position into the global index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wildrange.session import work_dir

_POSITION_BITS = 33


def csv_value(c: Column, dtype: T.DataType) -> Column:
    """One CSV field: NA for NULL, quoted text with inner quotes doubled, TRUE/FALSE, numbers as text."""
    if isinstance(dtype, T.StringType):
        text = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("NA"))


def export_csv_lines(spark: SparkSession, df: DataFrame, columns, sort_keys, path: str | None = None) -> DataFrame:
    """``(row_index, line)`` of ``df`` as CSV; also written as text files under ``path``.

    Row 0 is the header: an empty first field, then the column names.
    """
    base = path or work_dir(spark, "csv_export")
    rest = [c for c in columns if c not in sort_keys]
    ordered = df.select(*columns).orderBy(*[F.asc_nulls_last(k) for k in sort_keys], *[F.asc_nulls_last(c) for c in rest])
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = [csv_value(F.col(c), types[c]) for c in columns]
    numbered = ordered.select(F.monotonically_increasing_id().alias("_mid"), F.concat_ws(",", *fields).alias("_body"))
    numbered.write.mode("overwrite").parquet(f"{base}/numbered")
    stored = spark.read.parquet(f"{base}/numbered")
    stored = stored.select(
        F.shiftright("_mid", _POSITION_BITS).alias("_pid"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _POSITION_BITS), _POSITION_BITS)).alias("_pos"),
        "_body",
    )
    sizes = stored.groupBy("_pid").agg(F.count("*").alias("_n"))
    # One row per partition of the sorted output: a bounded table.
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    rows = stored.join(F.broadcast(offsets), "_pid").select(
        (F.col("_off") + F.col("_pos") + 1).cast("bigint").alias("row_index"), "_body"
    )
    data = rows.select("row_index", F.concat_ws(",", F.col("row_index").cast("string"), "_body").alias("line"))
    header = spark.createDataFrame([(0, "," + ",".join(columns))], "row_index bigint, line string")
    out = header.unionByName(data)
    out.write.mode("overwrite").parquet(f"{base}/lines")
    lines = spark.read.parquet(f"{base}/lines")
    lines.orderBy("row_index").select("line").write.mode("overwrite").text(f"{base}/csv")
    return lines
