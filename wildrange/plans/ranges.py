"""Native ranges: distinct (species, region) pairs of checklist taxa."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = ("province", "ecoregion")


def native_pairs(geocoded: DataFrame) -> DataFrame:
    """Distinct ``(species, region_level, region)`` of geocoded occurrences, NULL region included.

    ``distinct`` aggregates map-side first, so a taxon holding a large share of
    the records shuffles one row per region per partition.
    """
    return geocoded.where(F.col("species").isNotNull()).select("species", "region_level", "region").distinct()


def native_pair_counts(geocoded: DataFrame) -> DataFrame:
    """``(species, region_level, region, n_occurrences)`` of geocoded rows, NULL region included.

    Partial counts combine map-side, so a taxon holding a large share of the
    records shuffles one row per region per partition.
    """
    return (
        geocoded.where(F.col("species").isNotNull())
        .groupBy("species", "region_level", "region")
        .agg(F.count("*").alias("n_occurrences"))
    )


def native_range(geocoded: DataFrame, checklist: DataFrame) -> DataFrame:
    """Checklist taxa with their native pairs; a taxon without a pair at a level keeps one NULL-region row."""
    return range_from_pairs(native_pairs(geocoded), checklist)


def range_from_pairs(pairs: DataFrame, checklist: DataFrame) -> DataFrame:
    """Left join from (checklist taxon x level) to the distinct pairs."""
    taxa = checklist.select("species", "crop_group", "crop").withColumn(
        "region_level", F.explode(F.array(*[F.lit(level) for level in LEVELS]))
    )
    return taxa.join(pairs, ["species", "region_level"], "left").select(
        "species", "region_level", "region", "crop_group", "crop"
    )
