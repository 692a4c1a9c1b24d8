"""Geometry as nested arrays, with JVM-side expressions over them.

A MultiPolygon is ``array<array<array<array<double>>>>``: parts, rings,
positions, ``[lon, lat]``. A Polygon is lifted to a MultiPolygon of one part.
Measures (area, bounds, vertex counts) and the point-in-ring test are written
with Spark's higher-order functions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION = "array<double>"
RING = f"array<{POSITION}>"
POLYGON = f"array<{RING}>"
MULTIPOLYGON = f"array<{POLYGON}>"
EDGE = "struct<x1:double,y1:double,x2:double,y2:double>"


def parse_geojson(geometry: Column | str) -> Column:
    """MultiPolygon coordinates from GeoJSON Polygon or MultiPolygon text."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    kind = F.get_json_object(g, "$.type")
    coords = F.get_json_object(g, "$.coordinates")
    return (
        F.when(kind == "Polygon", F.array(F.from_json(coords, POLYGON)))
        .when(kind == "MultiPolygon", F.from_json(coords, MULTIPOLYGON))
    )


def to_geojson(mp: Column | str) -> Column:
    """GeoJSON text of a MultiPolygon column; a shape of one part is a Polygon."""
    shape = F.col(mp) if isinstance(mp, str) else mp
    one = F.concat(F.lit('{"type":"Polygon","coordinates":'), F.to_json(F.get(shape, 0)), F.lit("}"))
    many = F.concat(F.lit('{"type":"MultiPolygon","coordinates":'), F.to_json(shape), F.lit("}"))
    return F.when(F.size(shape) == 1, one).otherwise(many)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace signed area of a closed ring (positive when counter-clockwise)."""
    n = F.size(ring)
    head = F.slice(ring, 1, n - 1)
    tail = F.slice(ring, 2, n - 1)
    terms = F.zip_with(head, tail, lambda a, b: a[0] * b[1] - b[0] * a[1])
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / 2.0


def polygon_area(poly: Column) -> Column:
    """Area of one polygon: outer ring minus its holes."""
    areas = F.transform(poly, lambda r: F.abs(ring_signed_area(r)))
    holes = F.aggregate(F.slice(areas, 2, F.greatest(F.size(areas) - 1, F.lit(0))), F.lit(0.0), lambda a, x: a + x)
    return F.get(areas, 0) - holes


def multipolygon_area(mp: Column) -> Column:
    """Planar area of a MultiPolygon, holes subtracted, parts summed."""
    return F.aggregate(F.transform(mp, polygon_area), F.lit(0.0), lambda a, x: a + x)


def centroid(mp: Column) -> Column:
    """Planar centre ``x, y`` of a MultiPolygon's whole area, holes left out; NULL without an area."""

    def moments(poly: Column) -> Column:
        outer = F.get(poly, 0)
        return F.transform(poly, lambda ring, i: _ring_moments(ring, F.get(F.get(outer, 0), 0), F.get(F.get(outer, 0), 1), F.when(i == 0, 1.0).otherwise(-1.0)))

    zero = F.struct(*[F.lit(0.0).alias(n) for n in ("area", "x", "y")])
    total = F.aggregate(F.flatten(F.transform(mp, moments)), zero, lambda t, m: F.struct(*[(t[n] + m[n]).alias(n) for n in ("area", "x", "y")]))
    return F.transform(F.array(total), lambda t: F.struct(*[F.try_divide(t[n], t["area"]).alias(n) for n in ("x", "y")]))[0]


def _ring_moments(ring: Column, x0: Column, y0: Column, sign: Column) -> Column:
    """A ring's area and first moments with the given sign, summed relative to (x0, y0) so that small shapes keep their digits."""
    n = F.size(ring)
    edges = F.zip_with(
        F.slice(ring, 1, n - 1),
        F.slice(ring, 2, n - 1),
        lambda a, b: F.struct((a[0] - x0).alias("ax"), (a[1] - y0).alias("ay"), (b[0] - x0).alias("bx"), (b[1] - y0).alias("by")),
    )

    def add(t: Column, e: Column) -> Column:
        cross = e["ax"] * e["by"] - e["bx"] * e["ay"]
        return F.struct((t["area"] + cross / 2).alias("area"), (t["x"] + cross * (e["ax"] + e["bx"]) / 6).alias("x"), (t["y"] + cross * (e["ay"] + e["by"]) / 6).alias("y"))

    zero = F.struct(*[F.lit(0.0).alias(c) for c in ("area", "x", "y")])

    def placed(t: Column) -> Column:
        turn = F.signum(t["area"]) * sign
        return F.struct((turn * t["area"]).alias("area"), (turn * (t["x"] + x0 * t["area"])).alias("x"), (turn * (t["y"] + y0 * t["area"])).alias("y"))

    return F.aggregate(edges, zero, add, placed)


def positions(mp: Column) -> Column:
    """All listed positions of a MultiPolygon, closing repeats included."""
    return F.flatten(F.flatten(mp))


def shape_stats(mp: Column) -> dict[str, Column]:
    """Part, ring and vertex counts, bounds and area of a MultiPolygon column."""
    pts = positions(mp)
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return {
        "n_parts": F.size(mp),
        "n_rings": F.aggregate(F.transform(mp, F.size), F.lit(0), lambda a, x: a + x),
        "n_vertices": F.size(pts),
        "min_lon": F.array_min(xs),
        "min_lat": F.array_min(ys),
        "max_lon": F.array_max(xs),
        "max_lat": F.array_max(ys),
        "area": multipolygon_area(mp),
    }


def ring_edges(ring: Column) -> Column:
    """Edges of a ring as ``array<struct<x1,y1,x2,y2>>``, closing edge included.

    The closing edge (last to first position) has zero length when the ring is
    already closed, which changes no test below.
    """
    nxt = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.zip_with(
        ring,
        nxt,
        lambda a, b: F.struct(a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")),
    )


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def on_any_edge(edges: Column, px: Column, py: Column) -> Column:
    """True when the point lies on one of the edges (vertices included)."""
    return F.exists(
        edges,
        lambda e: (_cross(e, px, py) == 0)
        & (px >= F.least(e["x1"], e["x2"]))
        & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"]))
        & (py <= F.greatest(e["y1"], e["y2"])),
    )


def crossings(edges: Column, px: Column, py: Column) -> Column:
    """Edges crossed by the ray from the point towards +x (even-odd rule).

    Written with a cross product instead of a division, so horizontal edges
    never divide by zero: an edge spanning the point's latitude is crossed when
    the point lies on the left of the edge's upward direction.
    """
    return F.aggregate(
        edges,
        F.lit(0),
        lambda acc, e: acc
        + F.when(
            ((e["y1"] > py) != (e["y2"] > py)) & (_cross(e, px, py) * (e["y2"] - e["y1"]) > 0),
            1,
        ).otherwise(0),
    )


def point_in_edges(edges: Column, px: Column, py: Column) -> Column:
    """Border-inclusive even-odd containment over a set of ring edges."""
    return on_any_edge(edges, px, py) | (crossings(edges, px, py) % 2 == 1)
