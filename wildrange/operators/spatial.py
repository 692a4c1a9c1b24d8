"""Grid-indexed point-in-polygon join.

Spark has no spatial join, so containment is expressed as an equi-join on a
grid cell followed by an exact test:

* Each polygon part is cut into the cells of a regular lon/lat grid. A cell
  that no edge touches is wholly inside or wholly outside the part; inside
  cells become "full" candidates that need no test. Cells that an edge
  touches keep only the edges that can matter for a point in that cell: those
  spanning the cell's latitude strip and not lying wholly to its left.
* The index holds one row per cell with the list of candidate features, so a
  point (which has exactly one cell) joins one index row and is never
  duplicated by the join. Matching features are found with higher-order
  functions on the JVM, and the result is exploded afterwards.

The index depends on the region layer only, not on the number of points. It
is broadcast when its measured size is under a bound, otherwise the points are
shuffled by cell (adaptive execution then splits hot cells).

Containment is border-inclusive (edges and vertices count), holes excluded,
with straight edges in the lon/lat plane; a point on a shared edge matches
every feature touching it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildrange.functions.geometry import EDGE, crossings, parse_geojson, point_in_edges, ring_edges

DEFAULT_CELL = 0.5
FEATURE_KEY = ["layer", "feature_id", "name", "eco_code"]
_PART_KEY = ["feature_id", "part"]
_MATCH = "struct<layer:string,feature_id:bigint,name:string,eco_code:string>"
_STRIP = f"struct<max_x:double,edge:{EDGE}>"


def _empty(element: str) -> Column:
    return F.array().cast(f"array<{element}>")


def feature_edges(features: DataFrame) -> DataFrame:
    """One row per ring edge of every polygon part of every feature."""
    parts = features.select("feature_id", F.posexplode(parse_geojson("geometry")).alias("part", "poly"))
    edges = parts.select(*_PART_KEY, F.explode(F.flatten(F.transform("poly", ring_edges))).alias("e"))
    return edges.select(*_PART_KEY, "e.x1", "e.y1", "e.x2", "e.y2")


def build_index(features: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """Grid index ``(cx, cy, cands)`` over features ``(layer, feature_id, name, eco_code, geometry)``.

    ``feature_id`` must be unique; it is the only join key used inside.
    """
    e = feature_edges(features).select(
        *_PART_KEY,
        F.struct("x1", "y1", "x2", "y2").alias("edge"),
        F.greatest("x1", "x2").alias("max_x"),
        F.floor(F.least("x1", "x2") / cell).alias("cx0"),
        F.floor(F.greatest("x1", "x2") / cell).alias("cx1"),
        F.floor(F.least("y1", "y2") / cell).alias("cy0"),
        F.floor(F.greatest("y1", "y2") / cell).alias("cy1"),
    )
    strip = (
        e.select(*_PART_KEY, "edge", "max_x", F.explode(F.sequence("cy0", "cy1")).alias("cy"))
        .groupBy(*_PART_KEY, "cy")
        .agg(F.collect_list(F.struct("max_x", "edge")).alias("strip"))
    )
    touched = (
        e.select(*_PART_KEY, "cy0", "cy1", F.explode(F.sequence("cx0", "cx1")).alias("cx"))
        .select(*_PART_KEY, "cx", F.explode(F.sequence("cy0", "cy1")).alias("cy"))
        .distinct()
    )
    bbox = e.groupBy(*_PART_KEY).agg(
        F.min("cx0").alias("cx0"), F.max("cx1").alias("cx1"), F.min("cy0").alias("cy0"), F.max("cy1").alias("cy1")
    )
    every = bbox.select(*_PART_KEY, "cy0", "cy1", F.explode(F.sequence("cx0", "cx1")).alias("cx")).select(
        *_PART_KEY, "cx", F.explode(F.sequence("cy0", "cy1")).alias("cy")
    )
    untouched = every.join(touched, _PART_KEY + ["cx", "cy"], "left_anti")

    def strip_edges(cx: Column) -> Column:
        kept = F.filter(F.coalesce("strip", _empty(_STRIP)), lambda s: s["max_x"] >= cx * cell)
        return F.transform(kept, lambda s: s["edge"])

    centre_x = (F.col("cx") + 0.5) * cell
    centre_y = (F.col("cy") + 0.5) * cell
    full = (
        untouched.join(strip, _PART_KEY + ["cy"], "left")
        .where(crossings(strip_edges(F.col("cx")), centre_x, centre_y) % 2 == 1)
        .select("feature_id", "cx", "cy", F.lit(True).alias("full"), _empty(EDGE).alias("edges"))
    )
    edge_cells = touched.join(strip, _PART_KEY + ["cy"], "left").select(
        "feature_id", "cx", "cy", F.lit(False).alias("full"), strip_edges(F.col("cx")).alias("edges")
    )
    attrs = features.select(*FEATURE_KEY)
    return (
        full.unionByName(edge_cells)
        .join(attrs, "feature_id")
        .groupBy("cx", "cy")
        .agg(F.collect_list(F.struct(*FEATURE_KEY, "full", "edges")).alias("cands"))
    )


def locate(
    points: DataFrame,
    index: DataFrame,
    lon: str,
    lat: str,
    cell: float = DEFAULT_CELL,
    out: str = "matches",
) -> DataFrame:
    """Add ``out``: the distinct features ``(layer, feature_id, name, eco_code)`` containing each point.

    Every input row is kept exactly once; a point with a NULL coordinate or in
    no feature gets an empty array. Spark broadcasts an index that it measures to
    be small, and joins a larger one by shuffling the points on their cell.
    """
    px, py = F.col(lon), F.col(lat)
    keyed = points.withColumns({"_cx": F.floor(px / cell), "_cy": F.floor(py / cell)})
    idx = index.withColumnsRenamed({"cx": "_cx", "cy": "_cy"})
    joined = keyed.join(idx, ["_cx", "_cy"], "left")
    hits = F.filter("cands", lambda c: c["full"] | point_in_edges(c["edges"], px, py))
    found = F.array_distinct(F.transform(hits, lambda c: F.struct(*[c[k].alias(k) for k in FEATURE_KEY])))
    found = F.coalesce(found, _empty(_MATCH))
    return joined.withColumn(out, found).drop("_cx", "_cy", "cands")


def layer_matches(matches: Column | str, layer: str) -> Column:
    """The matches of one layer."""
    m = F.col(matches) if isinstance(matches, str) else matches
    return F.filter(m, lambda c: c["layer"] == layer)
