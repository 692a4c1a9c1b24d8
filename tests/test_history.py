"""Monthly history against rebuilding the coverage from what had been delivered by then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wildrange import jobs
from wildrange.pipeline import GapBuild
from wildrange.plans.history import version_months
from wildrange.sources.tables import Tables


@pytest.fixture(scope="module")
def history(spark, data_root):
    return {(r["month"], r["region_level"]): r for r in jobs.coverage_history(spark, data_root).collect()}


@pytest.mark.parametrize("moment", [dt.datetime(2022, 7, 1, tzinfo=dt.timezone.utc), None])
def test_month_equals_a_rebuild(spark, data_root, history, moment):
    build = GapBuild(spark, data_root, Tables(spark, data_root).delivered_before(moment))
    month = max(m for m, _ in history) if moment is None else (moment - dt.timedelta(days=1)).date().replace(day=1)
    for level, table in (("province", build.coverage_province), ("ecoregion", build.coverage_ecoregion)):
        want = table.agg(F.count("*"), F.sum("native_regions"), F.sum("covered_regions"), F.avg("range_covered")).first()
        got = history[month, level]
        assert tuple(got)[2:5] == tuple(v or 0 for v in want[:3])
        assert got["mean_covered"] == pytest.approx(want[3])


def test_months_have_no_breaks(history):
    months = sorted({m for m, _ in history})
    assert len(history) == 2 * len(months)
    assert len(months) == (months[-1].year - months[0].year) * 12 + months[-1].month - months[0].month + 1


def test_a_version_counts_until_a_newer_one_arrives(spark):
    day = dt.datetime(2020, 1, 1)
    rows = [(1, "a", day, 5), (1, "b", day + dt.timedelta(1), 7), (1, "c", day + dt.timedelta(2), 6), (2, "a", day, 3), (2, "a", day, 3)]
    got = version_months(spark.createDataFrame(rows, "gbif_id long, download_key string, modified_ts timestamp, since int"), 10)
    assert sorted((r["gbif_id"], r["download_key"], r["since"], r["until"]) for r in got.collect()) == [(1, "a", 5, 6), (1, "c", 6, 10), (2, "a", 3, 10)]
