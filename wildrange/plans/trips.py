"""Collecting trips: field records of one place, grouped by gaps in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildrange.operators.proximity import in_range

DAY_MICROS = 86_400_000_000
PLACE = ("cell_lon", "cell_lat")


def collecting_trips(current: DataFrame, gap_days: float = 3) -> DataFrame:
    """One row per trip to a 0.1-degree cell: records at most ``gap_days`` after the one before belong together.

    Records without an event time, without a position on the globe or with a
    geospatial issue take no part. Records in one time slot of the gap's length
    are always of one trip, so they are summed before places are ordered in time:
    a place has at most one row per slot and species there, however many records it holds.
    """
    gap = int(gap_days * DAY_MICROS)
    lon, lat = "decimal_longitude", "decimal_latitude"
    usable = current.where(F.col("event_ts").isNotNull() & F.col("has_coordinate") & ~F.col("has_geospatial_issue") & in_range(lon, lat))
    at = F.unix_micros("event_ts")
    slots = usable.groupBy(
        F.floor(F.col(lon) * 10).cast("int").alias("cell_lon"),
        F.floor(F.col(lat) * 10).cast("int").alias("cell_lat"),
        F.floor(at / max(gap, 1)).alias("slot"),
        "species",
    ).agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("n"))

    # A row starts a trip if all rows before it ended longer ago than the gap. Places stay together from here on, so nothing more is shuffled.
    in_time = Window.partitionBy(*PLACE).orderBy("first")
    before = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    started = slots.withColumn("start", F.when(F.coalesce(F.col("first") - before > gap, F.lit(True)), F.col("first")))
    trips = started.withColumn("start", F.last("start", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))

    whole = trips.groupBy(*PLACE, "start", "species").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
    return whole.groupBy(*PLACE, "start").agg(F.max("last").alias("last"), F.sum("n").alias("n_records"), F.count("species").alias("n_species")).select(
        *PLACE, F.timestamp_micros("start").alias("trip_start"), F.timestamp_micros("last").alias("trip_end"), "n_records", "n_species"
    )
