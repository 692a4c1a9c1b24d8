"""Map tables: projected point layers and per-polygon range status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildrange.functions.projection import NATIONAL_LCC, LambertConic
from wildrange.plans.gaps import domestic


def accession_map_layer(
    geocoded: DataFrame, gardens: DataFrame, species: str | None = None, projection: LambertConic = NATIONAL_LCC
) -> DataFrame:
    """Projected points: domestic accession origins plus gardens, or one species' origins from any country."""
    located = geocoded.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if species is None:
        points = domestic(located)
    else:
        points = located.where(F.col("species") == species)
    x, y = projection.xy("longitude", "latitude")
    acc = points.select(
        F.lit("accession").alias("point_type"),
        F.col("acc_id").alias("id"),
        "garden",
        "species",
        "longitude",
        "latitude",
        x.alias("x"),
        y.alias("y"),
    )
    if species is not None:
        return acc
    gx, gy = projection.xy("longitude", "latitude")
    gard = gardens.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        F.lit("garden").alias("point_type"),
        F.lit(None).cast("bigint").alias("id"),
        "garden",
        F.lit(None).cast("string").alias("species"),
        "longitude",
        "latitude",
        gx.alias("x"),
        gy.alias("y"),
    )
    return acc.unionByName(gard)


def range_status_map(
    crop_coverage: DataFrame, gap_province: DataFrame, gap_ecoregion: DataFrame, regions: DataFrame, clipped: DataFrame
) -> DataFrame:
    """Per (level, species of the case study, polygon): status 1 covered, 0 gap, NULL outside, and accessions.

    Species are paired with the polygons of their level by an equi-join on the
    level; both sides are small (one crop's taxa, one region layer).
    """
    species = crop_coverage.select("region_level", "species")
    polys = regions.where(F.col("layer") == "province").select(
        F.lit("province").alias("region_level"), "feature_id", F.col("name").alias("region")
    ).unionByName(clipped.select(F.lit("ecoregion").alias("region_level"), "feature_id", F.col("name").alias("region")))
    rows = gap_province.select(F.lit("province").alias("region_level"), "species", F.col("province").alias("region"), "garden").unionByName(
        gap_ecoregion.select(F.lit("ecoregion").alias("region_level"), "species", F.col("eco_name").alias("region"), "garden")
    )
    counts = (
        rows.where(F.col("region").isNotNull())
        .join(species, ["region_level", "species"], "left_semi")
        .groupBy("region_level", "species", "region")
        .agg(F.count("*").alias("_rows"), F.count("garden").alias("n_accessions"))
    )
    grid = species.join(polys, "region_level")
    out = grid.join(counts, ["region_level", "species", "region"], "left")
    status = F.when(F.col("n_accessions") > 0, 1).when(F.col("_rows") > 0, 0).cast("int")
    return out.select(
        "region_level",
        "species",
        "feature_id",
        "region",
        status.alias("status"),
        F.coalesce("n_accessions", F.lit(0)).cast("bigint").alias("n_accessions"),
    )
