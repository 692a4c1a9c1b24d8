"""How taxa spread: extents, similar floras, co-occurring taxa and connected ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildrange.operators.components import connected_components
from wildrange.operators.hull import hull_area
from wildrange.operators.minhash import minhash_similar_pairs
from wildrange.operators.setjoin import jaccard_join, overlap_join


def checklist_points(filtered: DataFrame, checklist: DataFrame) -> DataFrame:
    """Filtered occurrences whose species is on the checklist."""
    return filtered.join(checklist.select("species").distinct(), "species", "left_semi")


def species_extent(points: DataFrame) -> DataFrame:
    """Per species: point counts, bounding box, convex hull area and occupied 0.1-degree cells."""
    lon, lat = F.col("decimal_longitude"), F.col("decimal_latitude")
    per_point = points.groupBy("species", "decimal_longitude", "decimal_latitude").agg(F.count("*").alias("_n"))
    basic = per_point.groupBy("species").agg(
        F.sum("_n").cast("bigint").alias("n_points"),
        F.count("*").alias("n_distinct_points"),
        F.min(lon).alias("min_lon"),
        F.min(lat).alias("min_lat"),
        F.max(lon).alias("max_lon"),
        F.max(lat).alias("max_lat"),
    )
    cells = (
        per_point.select("species", F.floor(lon * 10).alias("cx"), F.floor(lat * 10).alias("cy"))
        .distinct()
        .groupBy("species")
        .agg(F.count("*").alias("occupied_cells"))
    )
    hulls = hull_area(per_point, "species", "decimal_longitude", "decimal_latitude")
    return basic.join(hulls, "species", "left").join(cells, "species").select(
        "species",
        "n_points",
        "n_distinct_points",
        "min_lon",
        "min_lat",
        "max_lon",
        "max_lat",
        F.coalesce("hull_area", F.lit(0.0)).alias("hull_area"),
        "occupied_cells",
    )


def _level_sets(native: DataFrame, level: str, set_col: str, elem_col: str) -> DataFrame:
    rows = native.where((F.col("region_level") == level) & F.col("region").isNotNull())
    return rows.select(F.col(set_col).alias("set_id"), F.col(elem_col).alias("elem")).distinct()


def region_similarity(native: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of ecoregions whose native species sets have Jaccard index >= threshold (exact)."""
    members = _level_sets(native, "ecoregion", "region", "species")
    pairs = jaccard_join(members, threshold)
    return pairs.select(
        F.col("a").alias("region_a"), F.col("b").alias("region_b"), "shared", "union_size", "jaccard"
    )


def region_similarity_approx(native: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Similar ecoregion pairs by MinHash estimate of the Jaccard index."""
    members = _level_sets(native, "ecoregion", "region", "species")
    pairs = minhash_similar_pairs(members, threshold)
    return pairs.select(F.col("a").alias("region_a"), F.col("b").alias("region_b"), "jaccard")


def species_cooccurrence(native: DataFrame, min_shared: int = 3) -> DataFrame:
    """Pairs of species sharing at least ``min_shared`` native provinces.

    Many species have the same provinces, so the distinct province sets are
    compared first, and the similar ones then expanded to their species.
    """
    members = _level_sets(native, "province", "species", "region")
    sets = members.groupBy("set_id").agg(F.sort_array(F.collect_set("elem")).alias("provinces"))
    sets = sets.where(F.size("provinces") >= min_shared).withColumn("key", F.to_json("provinces"))
    distinct = sets.select("key", "provinces").distinct()
    shared = overlap_join(distinct.select(F.col("key").alias("set_id"), F.explode("provinces").alias("elem")), min_shared)
    both = shared.unionByName(shared.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))
    both = both.unionByName(distinct.select(F.col("key").alias("a"), F.col("key").alias("b"), F.size("provinces").cast("long").alias("shared")))
    names = sets.select("key", "set_id")
    pairs = (
        both.join(names.withColumnsRenamed({"key": "a", "set_id": "species_a"}), "a")
        .join(names.withColumnsRenamed({"key": "b", "set_id": "species_b"}), "b")
        .where("species_a < species_b")
        .select(F.col("species_a").alias("a"), F.col("species_b").alias("b"), "shared")
    )
    groups = native.select("species", "crop_group").distinct()
    ga = groups.withColumnsRenamed({"species": "a", "crop_group": "ga"})
    gb = groups.withColumnsRenamed({"species": "b", "crop_group": "gb"})
    out = pairs.join(ga, "a", "left").join(gb, "b", "left")
    same = F.coalesce(F.col("ga") == F.col("gb"), F.lit(False))
    return out.select(F.col("a").alias("species_a"), F.col("b").alias("species_b"), "shared", same.alias("same_group"))


def range_connectivity(native: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Per (species, native ecoregion): its connected piece of the adjacency graph within the range."""
    nodes = _level_sets(native, "ecoregion", "species", "region").select(
        F.col("set_id").alias("grp"), F.col("elem").alias("node")
    )
    labelled = connected_components(nodes, adjacency)
    sizes = labelled.groupBy("grp", "component").agg(F.count("*").alias("component_size"))
    counts = sizes.groupBy("grp").agg(F.count("*").alias("n_components"))
    return (
        labelled.join(sizes, ["grp", "component"])
        .join(counts, "grp")
        .select(F.col("grp").alias("species"), F.col("node").alias("region"), "component", "n_components", "component_size")
    )
