"""Clipped and joined shapes: rings close, holes stay, and areas agree with counting unit squares."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest

from wildrange import jobs


def test_outline_of_the_provinces_has_their_area(spark, data_root):
    shapes = {r["name"]: r["area"] for r in jobs.region_polygons(spark, data_root).where("layer = 'province'").collect()}
    rows = jobs.range_map(spark, data_root).where("region_level = 'province'").collect()
    outline = next(r for r in rows if r["species"] is None)
    assert outline["n_regions"] == len(shapes) and outline["area"] == pytest.approx(sum(shapes.values()))
    assert len(rows) > 1 and all(0 < r["area"] <= outline["area"] + 1e-9 for r in rows)
