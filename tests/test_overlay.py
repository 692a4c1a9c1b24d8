"""Polygon intersection areas and the Lambert conformal conic projection."""

from __future__ import annotations

import json

import pytest

from wildrange.functions.projection import NATIONAL_LCC

P = {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]}
R = {"type": "Polygon", "coordinates": [[[4, 0], [8, 0], [8, 4], [4, 4], [4, 0]]]}
CLIP = {"type": "Polygon", "coordinates": [[[1.5, 0], [6, 0], [6, 4], [1.5, 4], [1.5, 0]]]}
L_SHAPE = {"type": "Polygon", "coordinates": [[[0, 0], [3, 0], [3, 1], [1, 1], [1, 3], [0, 3], [0, 0]]]}


def test_projection_point():
    x, y = NATIONAL_LCC.xy_python(-123.250194, 49.253541)
    assert x == pytest.approx(-2213166.0, abs=1.0)
    assert y == pytest.approx(7177022.8, abs=1.0)


def test_projection_columns_match_python(spark):
    df = spark.createDataFrame([(-123.250194, 49.253541), (-75.0, 45.0), (None, 50.0)], "lon double, lat double")
    x, y = NATIONAL_LCC.xy("lon", "lat")
    rows = df.select(x.alias("x"), y.alias("y")).collect()
    for (lon, lat), r in zip([(-123.250194, 49.253541), (-75.0, 45.0)], rows):
        px, py = NATIONAL_LCC.xy_python(lon, lat)
        assert r["x"] == pytest.approx(px) and r["y"] == pytest.approx(py)
    assert rows[2]["x"] is None
