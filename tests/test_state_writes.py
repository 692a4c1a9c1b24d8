"""How much a load costs: what the gap state, the load counts and the version filter write and carry."""

from __future__ import annotations

import os

import pytest
from wildrange.plans.accessions import ACCESSION_COLUMNS
from wildrange.plans.occurrences import current_filtered, occurrence_current, occurrence_filter

OCCURRENCES = (
    "gbif_id bigint, download_key string, taxon_key bigint, scientific_name string, species string, basis_of_record string, country_code string, "
    "has_coordinate boolean, has_geospatial_issue boolean, decimal_longitude double, decimal_latitude double, locality string, event_ts timestamp, modified_ts timestamp"
)


def versions(spark, *rows):
    """Records from (gbif_id, download_key, taxon_key, species, country_code)."""
    made = spark.createDataFrame(rows, "gbif_id bigint, download_key string, taxon_key bigint, species string, country_code string").selectExpr(
        "*", "species AS scientific_name", "'OBSERVATION' AS basis_of_record", "true AS has_coordinate", "false AS has_geospatial_issue", "5D AS decimal_longitude",
        "5D AS decimal_latitude", "'' AS locality", "timestamp '2020-01-01' AS event_ts", "timestamp '2020-01-02' AS modified_ts",
    )
    return made.select([c.split()[0] for c in OCCURRENCES.split(", ")])


def accessions(spark):
    values = {"acc_id": "1L", "file_row": "1L", "source_file": "'a.csv'", "garden": "'G'", "species": "'Aus bus'", "latitude": "'5'", "longitude": "'5'", "country": "'Canada'"}
    return spark.range(1).selectExpr(*[f"{values.get(c, 'CAST(NULL AS string)')} AS {c}" for c in ACCESSION_COLUMNS])


def test_rejected_versions_still_replace_accepted_ones(spark):
    rows = versions(spark, (1, "a", 1, "x", "CA"), (1, "b", 1, "x", "US"), (2, "a", 1, "x", "US"), (2, "b", 1, "y", "CA"), (3, "a", 9, "x", "CA"), (4, "a", None, "x", "CA"))
    keys = spark.sql("SELECT 1L AS taxon_key")
    slim = current_filtered(rows, keys)
    assert slim.columns == occurrence_filter(occurrence_current(rows), keys).columns
    assert slim.collect() == occurrence_filter(occurrence_current(rows), keys).collect()
    assert [r["gbif_id"] for r in slim.collect()] == [2]
    plan = slim.select("gbif_id", "species")._jdf.queryExecution().executedPlan().toString()
    shuffled = next(line for line in plan.splitlines() if "WindowGroupLimit" in line and "Partial" in line)
    assert "country_code" not in shuffled
