"""How known native ranges and their coverage grew, month by month, as files were delivered.

A month shows what a rebuild at its end would give. Instead of one rebuild for
each month, every record version gets the months in which it was the latest one
known, and is placed in its regions once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildrange.plans import geocode
from wildrange.plans.occurrences import occurrence_filter, utc_date, version_order
from wildrange.plans.ranges import LEVELS


def month_number(ts: str) -> Column:
    """Calendar months since year 0, in UTC."""
    day = utc_date(ts)
    return F.year(day) * 12 + F.month(day) - 1


def arrivals(rows: DataFrame, deliveries: DataFrame, key: str, first: int) -> DataFrame:
    """``rows`` with the month ``since`` in which their file arrived; files that aren't listed count from month ``first`` on."""
    log = deliveries.groupBy(F.col("delivery").alias(key)).agg(F.max(month_number("delivered_ts")).alias("since"))
    return rows.join(log, key, "left").withColumn("since", F.coalesce("since", F.lit(first)))


def version_months(versions: DataFrame, end: int) -> DataFrame:
    """The versions that were ever the latest known one of their record, from month ``since`` until before month ``until``."""
    newer = Window.partitionBy("gbif_id").orderBy(*version_order(), "since").rowsBetween(Window.unboundedPreceding, -1)
    return versions.withColumn("until", F.coalesce(F.min("since").over(newer), F.lit(end))).where("since < until")


def _native_months(geocoded: DataFrame) -> DataFrame:
    """``species, region_level, region, since, until``: spans of months in which a pair has a record."""
    pair = ["species", "region_level", "region"]
    known = geocoded.where(F.col("species").isNotNull() & F.col("region").isNotNull())
    steps = known.select(*pair, F.inline(F.array(*[F.struct(F.col(c).alias("since"), F.lit(n).alias("more")) for c, n in (("since", 1), ("until", -1))])))
    changes = steps.groupBy(*pair, "since").agg(F.sum("more").alias("more"))
    in_time = Window.partitionBy(*pair).orderBy("since")
    spans = changes.withColumns({"records": F.sum("more").over(in_time), "until": F.lead("since").over(in_time)})
    return spans.where("records > 0").select(*pair, "since", "until")


def coverage_history(
    occurrences: DataFrame, accessions: DataFrame, deliveries: DataFrame, key_set: DataFrame, checklist: DataFrame, regions: DataFrame, index: DataFrame
) -> DataFrame:
    """Per month and region level: taxa with a known region, their native and covered regions, and mean coverage.

    ``accessions`` are geocoded and have their ``source_file``. Months run from the
    first delivery to the last without a break; without deliveries there are none.
    As in the coverage tables, only accessions from Canada or from an unknown
    country count, and a native region that only others come from is left out.
    """
    spark = occurrences.sparkSession
    first, last = deliveries.select(F.min(month_number("delivered_ts")), F.max(month_number("delivered_ts"))).first()
    months = spark.range(first or 0, (last or -1) + 1).select(F.col("id").cast("int").alias("number"))
    end = (last or 0) + 1

    versions = version_months(arrivals(occurrences, deliveries, "download_key", first or 0), end)
    filtered = occurrence_filter(versions, key_set).join(checklist.select("species"), "species", "left_semi")
    native = _native_months(geocode.occurrence_geocode_rows(filtered, regions, extra=("since", "until"), index=index))

    domestic = F.col("country").isNull() | (F.col("country") == "Canada")
    places = F.array(*[F.struct(F.lit(level).alias("region_level"), F.col(c).alias("region")) for level, c in zip(LEVELS, ("province", "eco_name"), strict=True)])
    held = arrivals(accessions, deliveries, "source_file", first or 0).select("species", "since", "garden", domestic.alias("domestic"), F.inline(places))
    held = held.where(F.col("region").isNotNull()).groupBy("species", "region_level", "region").agg(
        F.min("since").alias("any_since"),
        F.min(F.when(F.col("domestic"), F.col("since"))).alias("held_since"),
        F.min(F.when(F.col("domestic") & F.col("garden").isNotNull(), F.col("since"))).alias("covered_since"),
    )
    # A region counts while it is native and without any accession, and again from its first domestic accession on.
    gaps = native.join(held, ["species", "region_level", "region"], "left").select(
        "species", "region_level", "since", F.least("until", "any_since").alias("until"), F.lit(end).alias("covered_since")
    )
    owned = held.where(F.col("held_since").isNotNull()).select(
        "species", "region_level", F.col("held_since").alias("since"), F.lit(end).alias("until"), F.coalesce("covered_since", F.lit(end)).alias("covered_since")
    )
    spans = gaps.unionByName(owned).where("since < until").join(checklist.select("species"), "species", "left_semi")
    monthly = spans.withColumn("number", F.explode(F.sequence("since", F.col("until") - 1)))
    taxa = monthly.groupBy("number", "region_level", "species").agg(F.count("*").alias("native"), F.count_if(F.col("number") >= F.col("covered_since")).alias("covered"))
    figures = taxa.groupBy("number", "region_level").agg(
        F.count("*").alias("n_taxa"), F.sum("native").alias("native_regions"), F.sum("covered").alias("covered_regions"), F.avg(F.col("covered") / F.col("native")).alias("mean_covered")
    )
    grid = months.withColumn("region_level", F.explode(F.array(*[F.lit(level) for level in LEVELS])))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_taxa", "native_regions", "covered_regions")]
    month = F.make_date(F.floor(F.col("number") / 12).cast("int"), (F.col("number") % 12 + 1).cast("int"), F.lit(1))
    return grid.join(figures, ["number", "region_level"], "left").select(month.alias("month"), "region_level", *counts, "mean_covered")
