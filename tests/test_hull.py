"""Staged convex hull areas against a brute-force hull per key."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from wildrange.operators.hull import hull_area


def _brute_area(points):
    """Area of the hull by keeping every point that lies on no strictly inner side (O(n^3))."""
    pts = sorted(set(points))
    if len(pts) < 3:
        return 0.0
    hull = set()
    for a, b in itertools.permutations(pts, 2):
        sides = [(b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) for p in pts]
        if all(s >= 0 for s in sides):
            hull.update([a, b])
    if len(hull) < 3:
        return 0.0
    cx = sum(p[0] for p in hull) / len(hull)
    cy = sum(p[1] for p in hull) / len(hull)
    ring = sorted(hull, key=lambda p: math.atan2(p[1] - cy, p[0] - cx))
    twice = sum(ring[i][0] * ring[(i + 1) % len(ring)][1] - ring[(i + 1) % len(ring)][0] * ring[i][1] for i in range(len(ring)))
    return abs(twice) / 2


def test_hull_areas_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    groups = {}
    # A large key spread over many partitions and salts, and many small ones.
    for _ in range(150):
        p = (round(rng.uniform(-10, 10), 3), round(rng.uniform(-5, 5), 3))
        rows.append(("big", *p))
    for k in range(40):
        for _ in range(rng.randint(1, 12)):
            rows.append((f"k{k}", float(rng.randint(0, 6)), float(rng.randint(0, 6))))
    # Odd keys: one point, repeated points, collinear points, NULL coordinates.
    rows += [("one", 1.0, 1.0), ("dup", 2.0, 2.0), ("dup", 2.0, 2.0), ("dup", 2.0, 2.0)]
    rows += [("line", float(i), 2.0 * i) for i in range(6)]
    rows += [(None, 0.0, 0.0), (None, 3.0, 0.0), (None, 0.0, 3.0), (None, 1.0, 1.0)]
    rows += [("nulls", None, 1.0), ("nulls", 0.0, 0.0), ("nulls", 1.0, 0.0), ("nulls", 0.0, 1.0), ("nulls", 1.0, None)]
    for key, x, y in rows:
        if x is not None and y is not None:
            groups.setdefault(key, []).append((x, y))
    df = spark.createDataFrame(rows, "species string, lon double, lat double").repartition(7)
    got = {r["species"]: r["hull_area"] for r in hull_area(df, "species", "lon", "lat").collect()}
    assert set(got) == set(groups)
    for key, pts in groups.items():
        assert got[key] == pytest.approx(_brute_area(pts), abs=1e-9), key
    assert got["one"] == 0.0 and got["dup"] == 0.0 and got["line"] == 0.0
    assert got["nulls"] == pytest.approx(0.5)
    assert got[None] == pytest.approx(4.5)
