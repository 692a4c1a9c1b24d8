"""Conservation scores and suspicious occurrences against comparing every row with every other."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from wildrange.functions.geometry import centroid, parse_geojson
from wildrange.operators.proximity import EARTH_KM
from wildrange.plans.conservation import conservation_score
from wildrange.plans.geocode import region_index
from wildrange.plans.suspects import occurrence_suspects

POINT = "gbif_id long, species string, decimal_longitude double, decimal_latitude double"


def distance(a, b):
    (x, y), (u, v) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * EARTH_KM * math.asin(min(1.0, math.sqrt(h)))


def box(x, y, u, v):
    return [[x, y], [u, y], [u, v], [x, v], [x, y]]


def test_centroid_leaves_holes_out(spark):
    shapes = [([[box(0, 0, 4, 2)]], (2, 1)), ([[box(0, 0, 4, 4), box(0, 0, 2, 4)[::-1]]], (3, 2)), ([[box(0, 0, 4, 4), box(0, 0, 2, 4)]], (3, 2)), ([[box(0, 0, 1, 1)], [box(9, 0, 11, 1)]], ((0.5 + 20) / 3, 0.5))]
    for parts, (x, y) in shapes:
        text = f'{{"type":"MultiPolygon","coordinates":{parts}}}'
        got = spark.createDataFrame([(text,)], "g string").select(centroid(parse_geojson("g")).alias("c")).first()["c"]
        assert (got["x"], got["y"]) == pytest.approx((x, y))


def test_suspects_match_comparing_all_rows(spark):
    rng = random.Random(5)
    border, province = box(-100, 40, -60, 60), box(-90, 45, -80, 55)
    regions = spark.createDataFrame(
        [(1, "border", "Land", None, f'{{"type":"Polygon","coordinates":[{border}]}}'), (2, "province", "North", None, f'{{"type":"Polygon","coordinates":[{province}]}}')],
        "feature_id long, layer string, name string, eco_code string, geometry string",
    )
    gardens = [(-75.0, 45.0), (-70.0, 50.0), (None, 45.0), (-70.0, 999.0)]
    places = [(-75.0, 45.0), (-85.0, 50.0), (-60.0, 50.0), (-70.0, 50.0), (179.9, 10.0), (-179.9, 10.0), (10.0, 89.0), (-95.0, 58.0), (0.0, -60.0)]
    rows = {i: (rng.choice(["Aus bus", "Aus cus", "Dus eus", None]), tuple(c + rng.gauss(0, 0.015) for c in rng.choice(places))) for i in range(70)}
    rows |= {100: ("Fus gus", (0.0, 0.0)), 101: ("Gus hus", (100.0, -40.0)), 102: ("Gus hus", (100.0, -40.0)), 103: ("Hus ius", (-60.0, 50.0)), 104: ("Hus ius", (60.0, 50.0)), 105: ("Ius jus", (0.0, 0.0)), 106: ("Ius jus", (8.9, 0.0))}
    want = {}
    for i, (species, p) in rows.items():
        others = [q for j, (s, q) in rows.items() if s == species and j != i]
        checks = {
            "outside_border": not (-100 <= p[0] <= -60 and 40 <= p[1] <= 60),
            "near_garden": any(distance(p, g) <= 2 for g in gardens[:2]),
            "region_centre": distance(p, (-85, 50)) <= 1,
            "isolated": species is not None and bool(others) and min(distance(p, q) for q in others) > 1000,
        }
        if any(checks.values()):
            want[i] = (species, [name for name, found in checks.items() if found])
    points = spark.createDataFrame([(i, s, *p) for i, (s, p) in rows.items()] + [(999, "Aus bus", 999.0, 0.0)], POINT)
    sites = spark.createDataFrame(gardens, "longitude double, latitude double")
    got = occurrence_suspects(points, regions, region_index(regions), sites).collect()
    assert len(got) == len(want) and {r["gbif_id"]: (r["species"], r["reasons"]) for r in got} == want
    assert {name for _, names in want.values() for name in names} == {"outside_border", "near_garden", "region_centre", "isolated"}


def test_scores_match_comparing_all_rows(spark):
    rng = random.Random(6)
    taxa = ["Aus bus", "Aus cus", "Dus eus", "Hus ius"]
    rows = [(i, rng.choice([*taxa[:2], "Off list"]), rng.uniform(-80, -74), rng.uniform(44, 47)) for i in range(200)] + [(900, taxa[0], 999.0, 1.0)]
    sheets = [(i, rng.choice(taxa[1:3]), *rng.choice([(None, None), (rng.uniform(-80, -74), rng.uniform(44, 47))]), rng.choice(["Canada", None, "USA"]), rng.choice(["East", "West", None])) for i in range(20)]
    native = [(s, "ecoregion", r) for s in taxa[:2] for r in ("East", "West", "North")] + [(taxa[2], "ecoregion", None), (taxa[1], "province", "P")]
    accessions = spark.createDataFrame(sheets, "acc_id long, species string, longitude double, latitude double, country string, eco_name string")
    checklist = spark.createDataFrame([(s, "Fruits") for s in taxa], "species string, crop_group string")
    got = conservation_score(spark.createDataFrame(rows, POINT), spark.createDataFrame(native, "species string, region_level string, region string"), accessions, accessions, checklist)
    found = {r["species"]: r for r in got.collect()}
    assert set(found) == set(taxa) and got.count() == len(taxa)
    for species in taxa:
        points = [(x, y) for _, s, x, y in rows if s == species and x < 181]
        own = [a for a in sheets if a[1] == species and a[4] != "USA"]
        cells = {(math.floor(x * 10), math.floor(y * 10)) for x, y in points}
        near = sum(any(a[2] is not None and distance(((cx + 0.5) / 10, (cy + 0.5) / 10), a[2:4]) <= 50 for a in own) for cx, cy in cells)
        eco = {r for s, level, r in native if s == species and level == "ecoregion" and r}
        shares = [len(own) / max(1, len(own) + len(points)), near / max(1, len(cells)), len(eco & {a[5] for a in own}) / max(1, len(eco))]
        r = found[species]
        assert (r["n_records"], r["n_accessions"]) == (len(points), len(own))
        assert [r["sampling"], r["geographic"], r["ecological"]] == pytest.approx(shares)
        assert r["score"] == pytest.approx(100 * sum(shares) / 3, abs=6e-5)
    assert found["Aus bus"]["score"] == 0 and found["Aus bus"]["priority"] == "high"
    assert found["Aus cus"]["geographic"] > 0


def test_records_are_read_once(spark, scratch):
    spark.createDataFrame([(1, "Aus bus", 10.0, 50.0), (2, "Aus bus", 20.0, 50.0)], POINT).write.parquet(scratch + "/records")
    accessions = spark.createDataFrame([("Aus bus", None, 10.3, 50.0)], "species string, country string, longitude double, latitude double")
    native = spark.createDataFrame([("Aus bus", "ecoregion", "North")], "species string, region_level string, region string")
    checklist = spark.createDataFrame([("Aus bus", "Cereals")], "species string, crop_group string")
    score = conservation_score(spark.read.parquet(scratch + "/records"), native, accessions, accessions.withColumn("eco_name", F.lit("North")), checklist)
    assert not [f for f in score.inputFiles() if "/records/" in f]
    assert [r["geographic"] for r in score.collect()] == [0.5]
