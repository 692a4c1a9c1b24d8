"""The shared gap-analysis build, assembled lazily from one input folder.

Each property is built on first use. Most stay lazy DataFrames; the stages
that several branches of one job read (the region index, the occurrence
counts per native pair, the geocoded accessions) are written once under the
session's checkpoint folder and read back. Branches of one plan prune and
filter a shared input differently, so Spark cannot reuse their exchanges;
without the written stage every branch would rescan and re-geocode the
occurrences. Each written stage is bounded by the region layers, the
checklist times the regions, or the accession files, never by the
occurrence count.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wildrange.plans import accessions as acc
from wildrange.plans import checklists, coverage, gaps, geocode, occurrences, ranges
from wildrange.sinks import files_fingerprint, written, written_once
from wildrange.sources.tables import Tables


class GapBuild:
    """Occurrences to native ranges to gap tables to coverage, over the tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, tables: Tables | None = None):
        self.spark = spark
        self.root = root
        self.tables = tables or Tables(spark, root)
        self.run_id = uuid.uuid4().hex

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write a stage read by several branches once and return it read back."""
        return written(self.spark, df, f"build/{name}", self.run_id)

    @property
    def checklist(self) -> DataFrame:
        return self.tables.taxa_checklist

    @property
    def regions(self) -> DataFrame:
        return self.tables.region_features

    @cached_property
    def key_set(self) -> DataFrame:
        return checklists.taxon_key_set(self.tables.taxon_keys)

    @cached_property
    def current(self) -> DataFrame:
        return occurrences.occurrence_current(self.tables.occurrences)

    @cached_property
    def filtered(self) -> DataFrame:
        return occurrences.current_filtered(self.tables.occurrences, self.key_set)

    @cached_property
    def index(self) -> DataFrame:
        """One grid index of the region layers, shared by every geocoding step of the build.

        The index depends on the region layers only, so it is written once per
        version of the region files (keyed by their paths, sizes and change
        times) and reused by every later build over the same layers.
        """
        key = f"cell{geocode.DEFAULT_CELL}-{files_fingerprint(self.spark, self.regions)}"
        return written_once(self.spark, lambda: geocode.region_index(self.regions), "region_index", key)

    @cached_property
    def geocoded(self) -> DataFrame:
        return geocode.occurrence_geocode(self.filtered, self.regions, self.index)

    @cached_property
    def pair_counts(self) -> DataFrame:
        """Occurrence rows per (species, region_level, region), NULL region included."""
        return self._stage(ranges.native_pair_counts(self.geocoded), "pair_counts")

    @cached_property
    def native(self) -> DataFrame:
        pairs = self.pair_counts.select("species", "region_level", "region")
        return ranges.range_from_pairs(pairs, self.checklist)

    @cached_property
    def compiled(self) -> DataFrame:
        return acc.accession_compile(self.tables.garden_accessions)

    @cached_property
    def accessions_geo(self) -> DataFrame:
        return self._stage(geocode.accession_geocode(self.compiled, self.regions, self.index), "accessions_geo")

    @cached_property
    def gap_province(self) -> DataFrame:
        return gaps.gap_table_province(self.native, self.accessions_geo, self.checklist)

    @cached_property
    def gap_ecoregion(self) -> DataFrame:
        return gaps.gap_table_ecoregion(self.native, self.accessions_geo, self.checklist)

    @cached_property
    def coverage_province(self) -> DataFrame:
        return coverage.coverage(self.gap_province, self.checklist, "province")

    @cached_property
    def coverage_ecoregion(self) -> DataFrame:
        return coverage.coverage(self.gap_ecoregion, self.checklist, "eco_name")
