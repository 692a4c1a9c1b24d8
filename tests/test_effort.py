"""Rarefaction against exact fractions, and clusters against a planted one and random maps."""

from __future__ import annotations

import random
from fractions import Fraction
from math import comb

import numpy as np
import pytest

from wildrange.plans.effort import CellMap, richness_at_equal_effort, richness_clusters


def test_expected_species_are_exact(spark):
    rng = random.Random(1)
    regions = {f"r{i}": [rng.randint(1, 40) for _ in range(rng.randint(1, 30))] for i in range(20)} | {"even": [1] * 25, "one": [100]}
    rows = [(f"s{j}", "province", r, n) for r, counts in regions.items() for j, n in enumerate(counts)]
    pairs = spark.createDataFrame([*rows, ("s0", "province", None, 5), ("off list", "province", "r0", 9)], "species string, region_level string, region string, n long")
    checklist = spark.createDataFrame([(f"s{j}",) for j in range(40)], "species string")
    for effort in (1, 25):
        found = {r["region"]: r for r in richness_at_equal_effort(pairs, checklist, effort).collect()}
        assert set(found) == set(regions)
        for region, counts in regions.items():
            total, once, twice = sum(counts), counts.count(1), counts.count(2)
            want = float(sum(1 - Fraction(comb(total - n, effort), comb(total, effort)) for n in counts)) if total >= effort else None
            assert found[region]["expected_species"] == (None if want is None else pytest.approx(want))
            assert found[region]["estimated_species"] == pytest.approx(len(counts) + once * (once - 1) / (2 * (twice + 1)))
            assert (found[region]["n_records"], found[region]["n_species"]) == (total, len(counts))


def test_a_planted_cluster_is_found(spark):
    rng = np.random.default_rng(2)
    cells = [(x, y, int(rng.poisson(5)) + (12 if abs(x - 10) <= 1 and abs(y - 10) <= 1 else 0)) for x in range(20) for y in range(20)]
    grid = spark.createDataFrame(cells, "cell_lon int, cell_lat int, n_species long")
    found = {(r["cell_lon"], r["cell_lat"]): r["p_value"] for r in richness_clusters(grid, 999).collect()}
    assert found[10, 10] == 0 and np.mean([p < 0.05 for p in found.values()]) < 0.1
    flat = richness_clusters(grid.withColumn("n_species", grid["cell_lon"] * 0 + 3), 99)
    assert flat.where("z is null and p_value is null").count() == 400
    assert richness_clusters(grid.limit(0)).count() == 0


def test_one_random_map_in_twenty_has_a_cluster():
    rng = np.random.default_rng(3)
    lon, lat = (a.ravel() for a in np.meshgrid(np.arange(12), np.arange(12)))
    chart = CellMap(lon, lat, rng.poisson(4, 144))
    highest = np.array([np.nanmax(chart.z(rng.permutation(chart.values))) for _ in range(4000)])
    limit = np.quantile(highest[:2000], 0.95)
    assert 0.03 < np.mean(highest[2000:] >= limit) < 0.07
