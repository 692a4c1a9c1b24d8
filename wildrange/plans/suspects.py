"""Accepted occurrences that are probably garden plants, placeholder coordinates or misplaced points."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildrange.functions.geometry import centroid, parse_geojson
from wildrange.operators.proximity import AXES, apart, around, boxed, chord, cube, in_range, in_space, least_gap, reaching
from wildrange.operators.spatial import layer_matches, locate
from wildrange.plans.geocode import BORDER, PROVINCE
from wildrange.sinks import written

REASONS = ("outside_border", "near_garden", "region_centre", "isolated")


def near_sites(points: DataFrame, sites: DataFrame, km: float) -> DataFrame:
    """Rows of ``points`` at most ``km`` from one of ``sites`` (``lon, lat``), such as gardens, which are spread thinly."""
    limit = chord(km)
    placed = sites.where(in_range("lon", "lat")).select("lon", "lat").distinct().withColumns(in_space("lon", "lat"))
    reach = placed.select(F.explode(around(cube(limit))).alias("cube"), *[F.col(a).alias(f"s_{a}") for a in AXES])
    left = points.withColumn("cube", cube(limit))
    return left.join(reach, (left["cube"] == reach["cube"]) & (apart("{}", "s_{}") <= limit**2), "left_semi").drop("cube")


def isolated(points: DataFrame, km: float) -> DataFrame:
    """Rows of ``points`` whose nearest other row of the same species is more than ``km`` away.

    Cubes are so small that two rows in one are never isolated. What is left is
    at most one row per species and cube, so few rows are compared with others,
    however many a species has. A species' only row is not isolated.
    """
    limit = chord(km)
    side = limit / math.sqrt(3) * (1 - 1e-9)
    placed = points.where(F.col("species").isNotNull()).select("gbif_id", F.col("species").alias("grp"), *AXES, cube(side).alias("cell"))
    cells = written(points.sparkSession, placed.groupBy("grp", "cell").agg(F.count("*").alias("many"), F.min("gbif_id").alias("gbif_id"), *boxed()), "isolated-cells")
    # Two cubes a side: cells within reach lie in the same or in neighbouring ones.
    wide = F.struct(*[F.floor(F.col("cell")[a] / 2).alias(a) for a in AXES])
    alone = cells.where("many = 1").select("gbif_id", "grp", F.col("cell").alias("own"), F.explode(around(wide)).alias("wide"), *[F.col("one")[a].alias(a) for a in AXES])
    others = cells.drop("gbif_id", "many").withColumn("wide", wide)
    near = alone.join(others, ["grp", "wide"]).where((F.col("own") != F.col("cell")) & (least_gap("{}", "{}") <= limit**2))
    linked = reaching(near.select(F.col("gbif_id").alias("link"), "grp", "cell", *AXES), placed, limit, side)
    several = cells.groupBy("grp").agg(F.sum("many").alias("rows")).where("rows > 1")
    lone = cells.where("many = 1").join(several, "grp", "left_semi").select("gbif_id")
    return lone.join(linked.select(F.col("link").alias("gbif_id")), "gbif_id", "left_anti")


def occurrence_suspects(
    filtered: DataFrame, regions: DataFrame, index: DataFrame, gardens: DataFrame, garden_km: float = 2.0, centre_km: float = 1.0, apart_km: float = 1000.0
) -> DataFrame:
    """``gbif_id, species, reasons`` of accepted occurrences with at least one reason for doubt, in the order of :data:`REASONS`.

    * outside_border: in no border feature;
    * near_garden: at most ``garden_km`` from a garden;
    * region_centre: at most ``centre_km`` from the centroid of a province, where
      records are put that only name their province;
    * isolated: more than ``apart_km`` from all other rows of its species.

    Rows and gardens without a position on the globe take no part.
    """
    lon, lat = "decimal_longitude", "decimal_latitude"
    rows = filtered.where(in_range(lon, lat)).select("gbif_id", "species", lon, lat).withColumns(in_space(lon, lat))
    points = written(filtered.sparkSession, rows, "suspect-points")
    centre = centroid(parse_geojson("geometry"))
    centres = regions.where(F.col("layer") == PROVINCE).select(centre.alias("c")).select(F.col("c.x").alias("lon"), F.col("c.y").alias("lat"))
    found = (
        locate(points, index, lon, lat).where(F.size(layer_matches("matches", BORDER)) == 0),
        near_sites(points, gardens.select(F.col("longitude").alias("lon"), F.col("latitude").alias("lat")), garden_km),
        near_sites(points, centres, centre_km),
        isolated(points, apart_km),
    )
    flags = found[0].select("gbif_id", F.lit(0).alias("reason"))
    for i, part in enumerate(found[1:], 1):
        flags = flags.union(part.select("gbif_id", F.lit(i)))
    names = F.array(*[F.lit(r) for r in REASONS])
    listed = flags.groupBy("gbif_id").agg(F.transform(F.array_sort(F.collect_set("reason")), lambda i: F.get(names, i)).alias("reasons"))
    return points.select("gbif_id", "species").join(listed, "gbif_id")
