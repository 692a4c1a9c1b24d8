"""Collecting trips against walking through each place's records in order of time."""

from __future__ import annotations

import datetime as dt
import math
import random

from wildrange.plans.trips import collecting_trips

START = dt.datetime(2021, 3, 1)
SCHEMA = (
    "gbif_id long, download_key string, taxon_key long, scientific_name string, species string, basis_of_record string, country_code string, has_coordinate boolean,"
    " has_geospatial_issue boolean, decimal_longitude double, decimal_latitude double, locality string, event_ts timestamp, modified_ts timestamp"
)


def record(i, species="Aus bus", lon=-75.05, lat=45.05, event=START, load="a", modified=START, issue=False):
    return (i, load, 1, "name", species, "OBSERVATION", "CA", lon is not None, issue, lon, lat, None, event, modified)


def expected(rows, gap):
    latest = {}
    for r in sorted(rows, key=lambda r: (r[13], r[1])):
        latest[r[0]] = r
    places = {}
    for r in latest.values():
        if r[12] and r[7] and not r[8] and abs(r[9]) <= 180 and abs(r[10]) <= 90:
            places.setdefault((math.floor(r[9] * 10), math.floor(r[10] * 10)), []).append(r)
    trips = set()
    for cell, found in places.items():
        found.sort(key=lambda r: r[12])
        trip = [found[0]]
        for r in found[1:] + [None]:
            if r is None or r[12] - trip[-1][12] > gap:
                trips.add((*cell, trip[0][12], trip[-1][12], len(trip), len({t[4] for t in trip} - {None})))
                trip = []
            trip.append(r)
    return trips


def some_records():
    rng = random.Random(3)
    rows = [
        record(i, rng.choice(["Aus bus", "Aus cus", None]), rng.choice([-75.05, -75.11, 179.99]), 45.05, rng.choice([None, *[START + dt.timedelta(hours=rng.randrange(3000))] * 9]), issue=i % 17 == 0)
        for i in range(250)
    ]
    edge = [record(1000, lon=1.0, event=START), record(1001, lon=1.0, event=START + dt.timedelta(days=3)), record(1002, lon=1.0, event=START + dt.timedelta(days=6, microseconds=1))]
    return rows + edge + [record(1003, lon=None, lat=None), record(1004, lon=999.0)]


def test_trips_match_walking_in_time(spark):
    rows = some_records()
    got = [tuple(r) for r in collecting_trips(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, dt.timedelta(days=3))
    assert collecting_trips(spark.createDataFrame([], SCHEMA)).count() == 0
