"""One job per analysis: each takes a SparkSession and the folder holding the input tables.

Jobs compose the DataFrame functions of :mod:`wildrange.plans`; the shared
build (current occurrences, geocoding, ranges, gap tables) comes from
:class:`wildrange.pipeline.GapBuild`. Jobs whose product is a stored table
write it under the session's checkpoint folder and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildrange.pipeline import GapBuild
from wildrange.plans import accessions as acc
from wildrange.plans import attrition, conservation, effort, history, holdings, suspects
from wildrange.plans import checklists, coverage, gaps, geocode, models, occurrences, priority, regions, richness, spread
from wildrange.plans.populations import Populations
from wildrange.session import work_dir
from wildrange.sinks import files_fingerprint, written
from wildrange.sources.raw import delivered_tables
from wildrange.sources.tables import Tables
from wildrange.streaming.upsert import OccurrenceStore

# ---- checklists -----------------------------------------------------------


def checklist_merge(spark: SparkSession, root: str) -> DataFrame:
    """Both source checklists united on exact names, keeping both crop labels."""
    t = Tables(spark, root)
    return checklists.checklist_merge(t.checklist_a, t.checklist_b)


def checklist_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the second source checklist whose name the first lacks."""
    t = Tables(spark, root)
    return checklists.checklist_diff(t.checklist_a, t.checklist_b)


def taxon_key_set(spark: SparkSession, root: str) -> DataFrame:
    """Distinct wanted taxon keys across all key files."""
    return checklists.taxon_key_set(Tables(spark, root).taxon_keys)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Checklist taxa per crop group, largest first."""
    return checklists.category_counts(Tables(spark, root).taxa_checklist)


def crop_types(spark: SparkSession, root: str) -> DataFrame:
    """Crop labels of the checklist and the accession files with counts."""
    t = Tables(spark, root)
    return checklists.crop_types(t.taxa_checklist, t.garden_accessions)


# ---- occurrences ----------------------------------------------------------


def occurrence_current(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Current version of every record, after adding the occurrences to the current-occurrence table.

    ``store`` is the folder of an :class:`OccurrenceStore` to update; without it
    a new one is made under the shared folder. The same files count as one load
    however often they are applied.
    """
    rows = Tables(spark, root).occurrences
    table = OccurrenceStore(spark, store or work_dir(spark, "occurrence_current"))
    table.apply(rows, files_fingerprint(spark, rows))
    return table.read()


def occurrence_filter(spark: SparkSession, root: str) -> DataFrame:
    """Current occurrences of wanted taxa with accepted basis, country, coordinates and no issue."""
    return GapBuild(spark, root).filtered.select(
        "gbif_id", "taxon_key", "species", "basis_of_record", "decimal_longitude", "decimal_latitude", "event_ts", "modified_ts"
    )


def occurrence_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid raw occurrence rows with every failing reason, written as the quarantine table."""
    return written(spark, occurrences.occurrence_quarantine(Tables(spark, root).occurrences), "occurrence_quarantine")


def late_occurrence_report(spark: SparkSession, root: str, lag_days: int = 365) -> DataFrame:
    """Records loaded more than ``lag_days`` after observation, per load month."""
    return occurrences.late_occurrence_report(GapBuild(spark, root).current, lag_days)


def heavy_hitter_taxa(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` taxa with most current records."""
    return occurrences.heavy_hitter_taxa(GapBuild(spark, root).current, k)


def occurrence_sample_per_species(spark: SparkSession, root: str, k: int = 50, seed: int = 0) -> DataFrame:
    """Uniform sample of at most ``k`` current records per species."""
    return occurrences.occurrence_sample_per_species(GapBuild(spark, root).current, k, seed)


def occurrence_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of current records per taxon key."""
    return occurrences.occurrence_count_quantiles(GapBuild(spark, root).current)


# ---- accessions -----------------------------------------------------------


def accession_compile(spark: SparkSession, root: str) -> DataFrame:
    """All accession files as one typed table."""
    return acc.accession_compile(Tables(spark, root).garden_accessions)


def accession_match(spark: SparkSession, root: str) -> DataFrame:
    """Inventory names split into species and variant, kept when on the checklist."""
    t = Tables(spark, root)
    return acc.accession_match(t.garden_inventory, t.taxa_checklist)


def accession_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Accession rows with unusable coordinates, names or gardens, written as the quarantine table."""
    t = Tables(spark, root)
    return written(spark, acc.accession_quarantine(t.garden_accessions, t.taxa_checklist), "accession_quarantine")


def garden_name_audit(spark: SparkSession, root: str) -> DataFrame:
    """Garden names in use, with counts and whether the directory lists them."""
    t = Tables(spark, root)
    return acc.garden_name_audit(t.garden_accessions, t.garden_inventory, t.gardens)


def accession_repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of alike accession rows for curators."""
    return acc.accession_repeat_report(Tables(spark, root).garden_accessions)


def inventory_intake_trend(spark: SparkSession, root: str) -> DataFrame:
    """Matched wild-relative accessions received per garden and year."""
    t = Tables(spark, root)
    return acc.inventory_intake_trend(t.garden_inventory, t.taxa_checklist)


def taxon_name_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Nearest checklist name for garden names off the checklist."""
    t = Tables(spark, root)
    return acc.taxon_name_reconcile(t.garden_accessions, t.garden_inventory, t.taxa_checklist)


# ---- regions and geocoding --------------------------------------------------


def region_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Region features parsed, with shape statistics."""
    return regions.region_polygons(Tables(spark, root).region_features)


def region_layer_export(spark: SparkSession, root: str, layer: str = "province") -> DataFrame:
    """A region layer written as GeoJSON Feature lines, read back as (feature_id, name, line)."""
    from wildrange.session import work_dir

    path = work_dir(spark, "region_layer_export")
    regions.write_layer(Tables(spark, root).region_features, layer, path)
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    back = regions.read_feature_lines(lines, layer)
    return lines.select(
        F.get_json_object("line", "$.properties.feature_id").cast("bigint").alias("feature_id"),
        F.get_json_object("line", "$.properties.name").alias("name"),
        "line",
    ).join(back.select("feature_id"), "feature_id")


def point_region_join(spark: SparkSession, root: str) -> DataFrame:
    """Every compiled accession with each province containing its point."""
    b = GapBuild(spark, root)
    return geocode.point_region_join(b.compiled, b.regions)


def occurrence_geocode(spark: SparkSession, root: str) -> DataFrame:
    """Filtered occurrences placed in provinces and border-clipped ecoregions."""
    return GapBuild(spark, root).geocoded


def accession_geocode(spark: SparkSession, root: str) -> DataFrame:
    """Accessions with province and ecoregion from their point; a stated province wins."""
    return GapBuild(spark, root).accessions_geo


def geocode_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit flags of geocoded accessions."""
    return geocode.geocode_audit(GapBuild(spark, root).accessions_geo)


def polygon_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Shared area of every intersecting (province, ecoregion) pair."""
    return regions.polygon_overlay(Tables(spark, root).region_features)


def region_layer_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Ranged ecoregions clipped to the border: area and bounds. The written layer also has their shapes as GeoJSON."""
    b = GapBuild(spark, root)
    layer = written(spark, regions.region_layer_prepare(b.regions, b.native), "region_layer_prepare")
    return layer.select("feature_id", "name", "eco_code", *regions.CLIP_FIGURES)


def range_map(spark: SparkSession, root: str) -> DataFrame:
    """One shape for each taxon's native regions, and the outline of each layer."""
    b = GapBuild(spark, root)
    return regions.range_map(b.native, b.regions)


def garden_projection(spark: SparkSession, root: str) -> DataFrame:
    """Garden locations in Lambert conformal conic metres."""
    return regions.garden_projection(Tables(spark, root).gardens)


def region_projection(spark: SparkSession, root: str) -> DataFrame:
    """Projected extent and area of every region feature."""
    return regions.project_region_extent(Tables(spark, root).region_features)


def accession_map_layer(spark: SparkSession, root: str, species: str | None = None) -> DataFrame:
    """Projected accession origins and gardens as one typed point table."""
    from wildrange.plans.maps import accession_map_layer as build

    b = GapBuild(spark, root)
    return build(b.accessions_geo, b.tables.gardens, species)


# ---- ranges and gap tables --------------------------------------------------


def native_range(spark: SparkSession, root: str) -> DataFrame:
    """Native (species, region) pairs of checklist taxa, with placeholders, written per level."""
    b = GapBuild(spark, root)
    return written(spark, b.native, "native_range", partition_by="region_level")


def gap_table_province(spark: SparkSession, root: str) -> DataFrame:
    """The province gap table, written."""
    return written(spark, GapBuild(spark, root).gap_province, "gap_table_province")


def gap_table_ecoregion(spark: SparkSession, root: str) -> DataFrame:
    """The ecoregion gap table, written."""
    return written(spark, GapBuild(spark, root).gap_ecoregion, "gap_table_ecoregion")


def gap_table_export(spark: SparkSession, root: str) -> DataFrame:
    """The province gap table as headed CSV lines with a row index, written as one CSV file set."""
    from wildrange.plans.export import export_csv_lines

    return export_csv_lines(spark, GapBuild(spark, root).gap_province, gaps.PROVINCE_COLUMNS, ["species", "province", "acc_id"])


# ---- coverage ---------------------------------------------------------------


def coverage_province(spark: SparkSession, root: str) -> DataFrame:
    """Per checklist taxon: coverage of its native provinces, written as the coverage table."""
    return written(spark, GapBuild(spark, root).coverage_province, "coverage_province")


def coverage_ecoregion(spark: SparkSession, root: str) -> DataFrame:
    """Per checklist taxon: coverage of its native ecoregions, written as the coverage table."""
    return written(spark, GapBuild(spark, root).coverage_ecoregion, "coverage_ecoregion")


def coverage_for_crop(spark: SparkSession, root: str, crop: str = "blueberry") -> DataFrame:
    """Case study of one crop at both levels, with no country filter."""
    b = GapBuild(spark, root)
    return coverage.coverage_for_crop(b.gap_province, b.gap_ecoregion, b.checklist, crop)


def coverage_report(spark: SparkSession, root: str, crop: str = "blueberry") -> DataFrame:
    """Case-study coverage with located share, percent labels and rows of means."""
    return coverage.coverage_report(coverage_for_crop(spark, root, crop))


def representation_ranged(spark: SparkSession, root: str) -> DataFrame:
    """Per crop group: taxa of the ecoregion coverage table with any accession."""
    return coverage.representation_ranged(GapBuild(spark, root).coverage_ecoregion)


def representation_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Per crop group: taxa held by at least one garden."""
    return coverage.representation_by_group(GapBuild(spark, root).gap_province)


def representation_overall(spark: SparkSession, root: str) -> DataFrame:
    """All taxa held by at least one garden, as one row."""
    return coverage.representation_overall(GapBuild(spark, root).gap_province)


def representation_by_iucn(spark: SparkSession, root: str) -> DataFrame:
    """Per red-list status: checklist taxa held by at least one garden."""
    b = GapBuild(spark, root)
    return coverage.representation_by_iucn(b.gap_province, b.checklist)


def missing_taxa(spark: SparkSession, root: str) -> DataFrame:
    """Checklist taxa without a province coverage row."""
    b = GapBuild(spark, root)
    return coverage.missing_taxa(b.checklist, b.coverage_province)


def garden_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per garden in the province gap table."""
    return coverage.garden_counts(GapBuild(spark, root).gap_province)


def _coverage_values(spark: SparkSession, root: str) -> DataFrame:
    b = GapBuild(spark, root)
    return coverage.coverage_values(b.coverage_province, b.coverage_ecoregion)


def coverage_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sd of range coverage per level, overall and per crop group."""
    return coverage.coverage_stats(_coverage_values(spark, root))


def coverage_boxplot(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of range coverage per level and crop group."""
    return coverage.coverage_boxplot(_coverage_values(spark, root))


def garden_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Gardens per accession-count bin."""
    return coverage.garden_size_histogram(coverage.garden_counts(GapBuild(spark, root).gap_province))


def coverage_bootstrap(spark: SparkSession, root: str, replicates: int = 200) -> DataFrame:
    """Bootstrap intervals of mean range coverage per level and crop group."""
    return models.coverage_bootstrap(_coverage_values(spark, root), replicates)


# ---- richness ---------------------------------------------------------------


def _gap_rows(spark: SparkSession, root: str) -> DataFrame:
    b = GapBuild(spark, root)
    return richness.gap_rows(b.gap_province, b.gap_ecoregion)


def richness_endemism(spark: SparkSession, root: str) -> DataFrame:
    """Richness and endemism of uncovered (species, region) pairs."""
    return richness.richness_endemism(_gap_rows(spark, root))


def region_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Regions ranked by endemics, then richness."""
    return richness.region_ranking(richness_endemism(spark, root))


def richness_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Richness and endemics per crop group and region."""
    return richness.richness_by_group(_gap_rows(spark, root))


def hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Richest region of each crop group at each level."""
    return richness.hotspots(richness_by_group(spark, root))


def richness_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Regions per richness bin."""
    return richness.richness_histogram(region_ranking(spark, root))


def grid_richness(spark: SparkSession, root: str) -> DataFrame:
    """Richness and records on a one-degree grid."""
    b = GapBuild(spark, root)
    return richness.grid_richness(b.filtered, b.checklist)


def richness_at_equal_effort(spark: SparkSession, root: str, sample: int = 100) -> DataFrame:
    """Expected species per region among ``sample`` records, and an estimate of those still unrecorded."""
    b = GapBuild(spark, root)
    return effort.richness_at_equal_effort(b.pair_counts.withColumnRenamed("n_occurrences", "n"), b.checklist, sample)


def richness_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Grid cells whose surroundings are richer than chance would explain."""
    return effort.richness_clusters(written(spark, grid_richness(spark, root), "grid_richness"))


def approx_region_richness(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-estimated distinct species per region."""
    return richness.approx_region_richness(GapBuild(spark, root).geocoded)


def range_status_map(spark: SparkSession, root: str, crop: str = "blueberry") -> DataFrame:
    """Per species of one crop and region polygon: covered, gap or outside the range."""
    from wildrange.plans.maps import range_status_map as build

    b = GapBuild(spark, root)
    crop_cov = coverage.coverage_for_crop(b.gap_province, b.gap_ecoregion, b.checklist, crop)
    clipped = regions.region_layer_prepare(b.regions, b.native)
    return build(crop_cov, b.gap_province, b.gap_ecoregion, b.regions, clipped)


# ---- spread and priorities ----------------------------------------------------


def species_extent(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box, hull area and occupied cells per checklist taxon."""
    b = GapBuild(spark, root)
    return spread.species_extent(spread.checklist_points(b.filtered, b.checklist))


def region_similarity(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Ecoregion pairs with similar native floras (exact Jaccard)."""
    return spread.region_similarity(GapBuild(spark, root).native, threshold)


def region_similarity_approx(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Ecoregion pairs with similar native floras (MinHash estimate)."""
    return spread.region_similarity_approx(GapBuild(spark, root).native, threshold)


def species_cooccurrence(spark: SparkSession, root: str, min_shared: int = 3) -> DataFrame:
    """Species pairs sharing at least ``min_shared`` native provinces."""
    return spread.species_cooccurrence(GapBuild(spark, root).native, min_shared)


def range_connectivity(spark: SparkSession, root: str) -> DataFrame:
    """Connected pieces of each taxon's native ecoregions."""
    b = GapBuild(spark, root)
    return spread.range_connectivity(b.native, regions.ecoregion_adjacency(b.regions))


def collection_priority(spark: SparkSession, root: str) -> DataFrame:
    """Uncovered native regions per taxon ranked by occurrence support."""
    b = GapBuild(spark, root)
    return priority.collection_priority(richness.gap_rows(b.gap_province, b.gap_ecoregion), b.pair_counts)


def range_change_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Native provinces per taxon per decade of observation."""
    b = GapBuild(spark, root)
    located = geocode.occurrence_geocode_rows(b.filtered, b.regions, extra=("event_ts",), index=b.index)
    return priority.range_change_by_decade(located, b.checklist)


def garden_complementarity(spark: SparkSession, root: str) -> DataFrame:
    """Greedy garden order covering most native (species, province) pairs."""
    return priority.garden_complementarity(GapBuild(spark, root).gap_province)


def _populations(spark: SparkSession, root: str, link_km: float) -> Populations:
    b = GapBuild(spark, root)
    return Populations(b.filtered, b.checklist, b.compiled, link_km)


def population_gaps(spark: SparkSession, root: str, link_km: float = 10.0) -> DataFrame:
    """Populations of each taxon and the accessions collected near them."""
    return _populations(spark, root, link_km).gaps()


def nearest_collections(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The nearest accessions to each population that no garden has collected from."""
    return _populations(spark, root, 10.0).nearest_collections(k)


def conservation_score(spark: SparkSession, root: str, buffer_km: float = 50.0) -> DataFrame:
    """How completely gardens conserve each checklist taxon, and its priority for collecting."""
    b = GapBuild(spark, root)
    return conservation.conservation_score(b.filtered, b.native, b.compiled, b.accessions_geo, b.checklist, buffer_km)


def occurrence_suspects(spark: SparkSession, root: str, garden_km: float = 2.0, centre_km: float = 1.0, apart_km: float = 1000.0) -> DataFrame:
    """Accepted occurrences that are probably planted, placeholders or misplaced, with the reasons."""
    b = GapBuild(spark, root)
    return suspects.occurrence_suspects(b.filtered, b.regions, b.index, b.tables.gardens, garden_km, centre_km, apart_km)


# ---- models -------------------------------------------------------------------


def accession_province_predict(spark: SparkSession, root: str) -> DataFrame:
    """Predicted province for accessions with no location."""
    return models.accession_province_predict(GapBuild(spark, root).accessions_geo)


def province_model_holdout(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Held-out accuracy of the province model against each garden's most common province."""
    return models.province_model_holdout(GapBuild(spark, root).accessions_geo, fraction, seed)


def native_status_model(spark: SparkSession, root: str) -> DataFrame:
    """Native or stray label per (taxon, ecoregion) pair from occurrence density."""
    b = GapBuild(spark, root)
    located = geocode.occurrence_geocode_rows(
        b.filtered, b.regions, extra=("event_ts", "decimal_longitude", "decimal_latitude"), index=b.index
    )
    return models.native_status_model(located)


def accession_province_holdout_by_garden(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the province model for each garden."""
    return models.province_holdout_by_garden(GapBuild(spark, root).accessions_geo)


def gap_build_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage at both region levels from a folder of raw files (see :mod:`wildrange.sources.raw`); both gap tables are written."""
    b = GapBuild(spark, folder, delivered_tables(spark, folder))
    parts = []
    for level, table in ((geocode.PROVINCE, b.gap_province), (geocode.ECOREGION, b.gap_ecoregion)):
        gap = written(spark, table, f"gap_table_{level}")
        region = "province" if level == geocode.PROVINCE else "eco_name"
        parts.append(coverage.coverage(gap, b.checklist, region).select(F.lit(level).alias("region_level"), "*"))
    return parts[0].unionByName(parts[1])


# ---- changes and holdings -------------------------------------------------------


def gap_table_changes(
    spark: SparkSession,
    root: str,
    from_ts: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
    to_ts: dt.datetime | None = None,
) -> DataFrame:
    """Gap rows that a refresh at ``to_ts`` adds to or removes from one at ``from_ts``, written as a table."""
    tables = Tables(spark, root)
    builds = [GapBuild(spark, root, tables.delivered_before(moment)) for moment in (from_ts, to_ts)]
    before, after = (gaps.gap_rows(b.gap_province, b.gap_ecoregion) for b in builds)
    return written(spark, gaps.gap_changes(before, after), "gap_table_changes")


def coverage_history(spark: SparkSession, root: str) -> DataFrame:
    """Native ranges and their coverage as known at the end of each month of deliveries."""
    b = GapBuild(spark, root)
    t = b.tables
    files = t.garden_accessions.select("acc_id", "source_file")
    return history.coverage_history(t.occurrences, b.accessions_geo.join(files, "acc_id"), t.deliveries, b.key_set, b.checklist, b.regions, b.index)


def garden_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Which garden holds which wild relative, over accession files and inventories."""
    t = Tables(spark, root)
    return holdings.garden_holdings(t.garden_accessions, t.garden_inventory, t.gardens, t.taxa_checklist)


def occurrence_attrition(spark: SparkSession, root: str) -> DataFrame:
    """At which check each checklist taxon loses its occurrence records."""
    b = GapBuild(spark, root)
    return attrition.occurrence_attrition(b.current, b.key_set, b.geocoded, b.checklist)
