"""Populations and nearest accessions against comparing all points, also at the poles and the date line."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from wildrange.operators.proximity import EARTH_KM, in_space, linked_cells
from wildrange.plans.populations import Populations


def distance(a, b):
    (x, y), (u, v) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * EARTH_KM * math.asin(min(1.0, math.sqrt(h)))


def expected(points, accessions, km, k):
    left, gaps, nearest = dict(points), {}, set()
    while left:
        first = min(left)
        group, edge = {first: left.pop(first)}, [first]
        while edge:
            at = edge.pop()
            for other in [i for i, p in left.items() if p[0] == group[at][0] and distance(p[1], group[at][1]) <= km]:
                group[other] = left.pop(other)
                edge.append(other)
        species = group[first][0]
        own = sorted((min(distance(p, q) for _, q in group.values()), i) for i, (s, p) in accessions.items() if s == species)
        close = sum(d <= km for d, _ in own)
        gaps[first] = (species, len(group), close)
        if not close:
            nearest |= {(first, n + 1, i, round(d, 6)) for n, (d, i) in enumerate(own[:k])} or {(first, None, None, None)}
    return gaps, nearest


@pytest.fixture(scope="module")
def world():
    rng = random.Random(8)
    centres = [(179.99, 10), (-179.99, 10.05), (0, 89.97), (120, 89.95), (-75, 45), (-75.3, 45.1), (20, -89.99), (-100, 50)]

    def place(spread):
        x, y = rng.choice(centres)
        return ((x + rng.gauss(0, spread) + 180) % 360 - 180, max(-90.0, min(90.0, y + rng.gauss(0, spread))))

    points = {i: (rng.choice(["Aus bus", "Aus cus", "Dus eus"]), place(0.12)) for i in range(420)}
    points |= {1000 + i: ("Aus bus", points[3][1]) for i in range(5)}
    accessions = {i: (rng.choice(["Aus bus", "Aus cus", "Fus gus"]), place(0.8)) for i in range(60)}
    accessions |= {100 + i: ("Aus bus", accessions[0][1]) for i in range(4)}
    return points, accessions


def test_populations_match_comparing_all_points(spark, world):
    points, accessions = world
    moment = dt.datetime(2020, 1, 1)
    occurrences = spark.createDataFrame([(i, s, *p, moment if i % 2 else None) for i, (s, p) in points.items()] + [(9000, "Aus bus", 999.0, 1.0, None), (9001, "Off list", 1.0, 1.0, None)], "gbif_id long, species string, decimal_longitude double, decimal_latitude double, event_ts timestamp")
    sheets = spark.createDataFrame([(i, s, None, *p) for i, (s, p) in accessions.items()] + [(9000, "Aus bus", None, None, 1.0)], "acc_id long, species string, garden string, longitude double, latitude double")
    checklist = spark.createDataFrame([(s, "group") for s in ("Aus bus", "Aus cus", "Dus eus", "Hus ius")], "species string, crop_group string")
    found = Populations(occurrences, checklist, sheets)
    gaps, nearest = expected(points, accessions, 10.0, 3)
    assert {r["population"]: (r["species"], r["n_occurrences"], r["n_accessions"]) for r in found.gaps().collect()} == gaps
    rows = found.nearest_collections(3).collect()
    assert {(r["population"], r["rank"], r["acc_id"], r["distance_km"] and round(r["distance_km"], 6)) for r in rows} == nearest


def test_connected_cells_share_a_number(spark):
    chain = spark.range(30).select(F.lit("Aus bus").alias("grp"), F.when(F.col("id") < 20, F.col("id") * 0.05).otherwise(F.col("id")).alias("lon"), F.lit(0.0).alias("lat"))
    _, linked = linked_cells(chain.withColumns(in_space("lon", "lat")), 10)
    assert dict(linked.dtypes)["root"] == "bigint"
    assert linked.select("root").distinct().count() == 11
