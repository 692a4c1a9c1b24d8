"""Readers for the input tables.

Each table is one Parquet data set named ``<name>.parquet`` under a folder
given by the caller. Column pruning and filter pushdown reach the Parquet scan
because every job selects and filters declaratively after this read.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "taxa_checklist",
    "checklist_a",
    "checklist_b",
    "taxon_keys",
    "occurrences",
    "garden_inventory",
    "garden_accessions",
    "gardens",
    "region_features",
    "deliveries",
)

OCCURRENCE_COLUMNS = (
    "gbif_id",
    "download_key",
    "taxon_key",
    "scientific_name",
    "species",
    "basis_of_record",
    "country_code",
    "has_coordinate",
    "has_geospatial_issue",
    "decimal_longitude",
    "decimal_latitude",
    "locality",
    "event_ts",
    "modified_ts",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the input tables of one folder, read once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def replaced(self, **tables: DataFrame) -> Tables:
        """These tables with some read from elsewhere."""
        other = Tables(self.spark, self.root)
        other._cache = self._cache | tables
        return other

    def delivered_before(self, moment: dt.datetime | None) -> Tables:
        """The tables as they were at ``moment``: without records and accession files delivered at or after it.

        Files that the ``deliveries`` log does not list always count as delivered.
        """
        then = Tables(self.spark, self.root)
        if moment is not None:
            late = self.deliveries.where(F.col("delivered_ts") >= F.lit(moment))
            for name, key in (("occurrences", "download_key"), ("garden_accessions", "source_file")):
                then._cache[name] = getattr(self, name).join(late.select(F.col("delivery").alias(key)), key, "left_anti")
        return then

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
