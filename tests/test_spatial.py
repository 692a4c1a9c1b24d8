"""Grid-indexed point-in-polygon join against direct ray casting."""

from __future__ import annotations

import json
import random

import pytest

from wildrange.operators.spatial import build_index, locate

SCHEMA = "feature_id long, layer string, name string, eco_code string, geometry string"

# A square with a square hole, and its neighbour sharing the edge x = 4.
P = {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]}
R = {"type": "MultiPolygon", "coordinates": [[[[4, 0], [8, 0], [8, 4], [4, 4], [4, 0]]]]}
# A concave shape spanning several grid cells.
C = {"type": "Polygon", "coordinates": [[[10, 0], [14, 0], [14, 4], [12, 1.5], [10, 4], [10, 0]]]}


def _features(spark):
    rows = [(1, "province", "P", None, json.dumps(P)), (2, "province", "R", None, json.dumps(R)), (3, "province", "C", None, json.dumps(C))]
    return spark.createDataFrame(rows, SCHEMA)


def _rings(geom):
    polys = geom["coordinates"] if geom["type"] == "MultiPolygon" else [geom["coordinates"]]
    return polys


def _on_segment(px, py, x1, y1, x2, y2):
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return abs(cross) < 1e-12 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def _inside(geom, px, py):
    """Even-odd ray casting over all rings; points on an edge count as inside."""
    for poly in _rings(geom):
        crossings = 0
        for ring in poly:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                if _on_segment(px, py, x1, y1, x2, y2):
                    return True
                if (y1 > py) != (y2 > py):
                    x = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                    if px < x:
                        crossings += 1
        if crossings % 2 == 1:
            return True
    return False


def test_fixed_points(spark):
    idx = build_index(_features(spark))
    pts = spark.createDataFrame(
        [(1, 3.0, 3.0), (2, 1.5, 1.5), (3, 9.0, 9.0), (4, None, None), (5, 4.0, 2.0)], "id long, lon double, lat double"
    )
    got = {r["id"]: sorted(m["name"] for m in r["matches"]) for r in locate(pts, idx, "lon", "lat").collect()}
    assert got == {1: ["P"], 2: [], 3: [], 4: [], 5: ["P", "R"]}


@pytest.mark.parametrize("shuffled", [False, True])
def test_random_points_match_ray_casting(spark, shuffled):
    rng = random.Random(7)
    pts = [(i, round(rng.uniform(-1, 15), 3), round(rng.uniform(-1, 5), 3)) for i in range(3000)]
    pts += [(5000 + i, float(x), float(y)) for i, (x, y) in enumerate([(4, 1), (12, 1.5), (0, 0), (14, 4), (1, 1.5)])]
    df = spark.createDataFrame(pts, "id long, lon double, lat double")
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        if shuffled:
            # An index over the broadcast threshold is joined by shuffling the points on their cell.
            for k in keys:
                spark.conf.set(k, "-1")
        out = locate(df, build_index(_features(spark)), "lon", "lat")
        got = {r["id"]: sorted(m["name"] for m in r["matches"]) for r in out.collect()}
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    geoms = {"P": P, "R": R, "C": C}
    for i, x, y in pts:
        want = sorted(name for name, g in geoms.items() if _inside(g, x, y))
        assert got[i] == want, (i, x, y)


def test_every_row_kept_once(spark):
    pts = spark.createDataFrame([(i, 4.0, 2.0) for i in range(50)], "id long, lon double, lat double")
    out = locate(pts, build_index(_features(spark)), "lon", "lat")
    assert out.count() == 50
