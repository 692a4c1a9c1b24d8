"""Range coverage: what share of each taxon's native regions is held in gardens.

Formulas over one species' gap-table rows:

* native_regions: distinct non-null regions. An out-of-range accession adds a
  region, so it raises both native and covered counts.
* covered_regions: those regions with at least one row holding a garden.
* accessions_with_geo: rows with both region and garden.
* accessions_no_geo: rows with NULL region whatever the garden, so a rangeless
  taxon's placeholder counts as one accession.
* total_accessions = with + no geo; at_least_one_accession = total > 0.

Taxa with no non-null region, and taxa off the checklist, get no row.
The aggregation runs in two levels, (species, region) then species, so each
level aggregates map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildrange.functions.text import percent_text
from wildrange.plans.accessions import checklist_species
from wildrange.plans.gaps import domestic

COVERAGE_FIGURES = (
    "native_regions",
    "covered_regions",
    "range_covered",
    "accessions_with_geo",
    "accessions_no_geo",
    "total_accessions",
    "at_least_one_accession",
)


def coverage(gap: DataFrame, checklist: DataFrame, region: str, country: str | None = "Canada") -> DataFrame:
    """Per checklist taxon with a known region: the seven coverage figures."""
    rows = domestic(gap, country)
    per_region = rows.groupBy("species", region).agg(F.count("*").alias("_rows"), F.count("garden").alias("_held"))
    located = F.col(region).isNotNull()
    per_species = per_region.groupBy("species").agg(
        F.count(region).alias("native_regions"),
        F.count_if(located & (F.col("_held") > 0)).alias("covered_regions"),
        F.coalesce(F.sum(F.when(located, F.col("_held"))), F.lit(0)).cast("bigint").alias("accessions_with_geo"),
        F.coalesce(F.sum(F.when(~located, F.col("_rows"))), F.lit(0)).cast("bigint").alias("accessions_no_geo"),
    )
    figures = per_species.where(F.col("native_regions") > 0).withColumns(
        {
            "range_covered": F.col("covered_regions") / F.col("native_regions"),
            "total_accessions": F.col("accessions_with_geo") + F.col("accessions_no_geo"),
        }
    )
    figures = figures.withColumn("at_least_one_accession", (F.col("total_accessions") > 0).cast("int"))
    return figures.join(checklist_species(checklist), "species").select("crop_group", "crop", "species", *COVERAGE_FIGURES)


def coverage_for_crop(
    gap_province: DataFrame, gap_ecoregion: DataFrame, checklist: DataFrame, crop: str = "blueberry"
) -> DataFrame:
    """Coverage of one crop's taxa at both levels, with no country filter."""
    taxa = checklist.where(F.col("crop") == crop)
    names = taxa.select("species")
    parts = []
    for level, gap, region in (("province", gap_province, "province"), ("ecoregion", gap_ecoregion, "eco_name")):
        rows = gap.join(names, "species", "left_semi")
        parts.append(coverage(rows, taxa, region, country=None).withColumn("region_level", F.lit(level)))
    out = parts[0].unionByName(parts[1])
    return out.select("region_level", "crop_group", "crop", "species", *COVERAGE_FIGURES)


def coverage_report(crop_coverage: DataFrame) -> DataFrame:
    """Case-study coverage with located share, percent labels and a closing row of means per level."""
    numeric = [c for c in COVERAGE_FIGURES] + ["located_share"]
    rows = crop_coverage.withColumn(
        "located_share",
        F.coalesce(F.try_divide(F.col("accessions_with_geo").cast("double"), F.col("total_accessions")), F.lit(0.0)),
    ).select("region_level", "species", F.lit(False).alias("is_mean"), *[F.col(c).cast("double").alias(c) for c in numeric])
    means = rows.groupBy("region_level").agg(*[F.avg(c).alias(c) for c in numeric]).select(
        "region_level", F.lit(None).cast("string").alias("species"), F.lit(True).alias("is_mean"), *numeric
    )
    labelled = rows.withColumns({"range_pct": percent_text("range_covered"), "located_pct": percent_text("located_share")})
    means = means.withColumns({"range_pct": F.lit(None).cast("string"), "located_pct": F.lit(None).cast("string")})
    return labelled.unionByName(means)


def representation_ranged(eco_coverage: DataFrame) -> DataFrame:
    """Per crop group: taxa of the ecoregion coverage table holding any accession."""
    return eco_coverage.groupBy("crop_group").agg(
        F.sum("at_least_one_accession").cast("bigint").alias("held"),
        F.count("*").alias("n"),
        (F.sum("at_least_one_accession") / F.count("*")).alias("proportion"),
    )


def held_species(gap_province: DataFrame, country: str | None = "Canada") -> DataFrame:
    """``(species, crop_group, held)`` over the country-filtered province gap table."""
    return domestic(gap_province, country).groupBy("species", "crop_group").agg(
        (F.count("garden") > 0).alias("held")
    )


def representation_by_group(gap_province: DataFrame) -> DataFrame:
    """Per crop group (NULL for off-checklist taxa): taxa held by at least one garden."""
    return held_species(gap_province).groupBy("crop_group").agg(
        F.count_if("held").alias("held"), F.count("*").alias("n"), (F.count_if("held") / F.count("*")).alias("proportion")
    )


def representation_overall(gap_province: DataFrame, label: str = "all taxa") -> DataFrame:
    """One row: taxa of the country-filtered province gap table held by at least one garden."""
    per = held_species(gap_province).groupBy("species").agg(F.max("held").alias("held"))
    return per.agg(
        F.lit(label).alias("label"),
        F.count_if("held").alias("held"),
        F.count("*").alias("n"),
        (F.count_if("held") / F.count("*")).alias("proportion"),
    )


def representation_by_iucn(gap_province: DataFrame, checklist: DataFrame) -> DataFrame:
    """Per red-list status of the checklist: taxa held by at least one garden."""
    held = held_species(gap_province).groupBy("species").agg(F.max("held").alias("held"))
    rows = checklist.select("species", "iucn_status").join(held, "species", "left")
    flag = F.coalesce(F.col("held"), F.lit(False))
    return rows.groupBy("iucn_status").agg(
        F.count_if(flag).alias("held"), F.count("*").alias("n"), (F.count_if(flag) / F.count("*")).alias("proportion")
    )


def missing_taxa(checklist: DataFrame, province_coverage: DataFrame) -> DataFrame:
    """Checklist taxa with no province coverage row."""
    return checklist.join(province_coverage.select("species"), "species", "left_anti").select(
        "species", "crop_group", "crop", "iucn_status"
    )


def garden_counts(gap_province: DataFrame) -> DataFrame:
    """Rows per garden in the province gap table, no country filter."""
    return gap_province.where(F.col("garden").isNotNull()).groupBy("garden").agg(F.count("*").alias("n"))


def coverage_values(province_coverage: DataFrame, eco_coverage: DataFrame) -> DataFrame:
    """``(region_level, crop_group, species, range_covered)`` of both coverage tables."""
    return province_coverage.select(
        F.lit("province").alias("region_level"), "crop_group", "species", "range_covered"
    ).unionByName(eco_coverage.select(F.lit("ecoregion").alias("region_level"), "crop_group", "species", "range_covered"))


def coverage_stats(values: DataFrame) -> DataFrame:
    """Mean and sample sd of range coverage per level, overall and per crop group.

    Grouping sets give both scopes from one aggregation.
    """
    stats = values.rollup("region_level", "crop_group").agg(
        F.count("*").alias("n"),
        F.avg("range_covered").alias("mean"),
        F.stddev_samp("range_covered").alias("sd"),
        F.grouping_id().alias("_gid"),
    )
    stats = stats.where(F.col("_gid") < 3)
    return stats.select(
        "region_level",
        F.when(F.col("_gid") == 1, "all").otherwise("group").alias("scope"),
        F.when(F.col("_gid") == 0, F.col("crop_group")).alias("crop_group"),
        "n",
        "mean",
        "sd",
        percent_text("mean").alias("mean_pct"),
    )


def coverage_boxplot(values: DataFrame) -> DataFrame:
    """Box-plot figures per (level, crop group): interpolated quartiles, whiskers at 1.5 IQR, outliers.

    The quartiles are window aggregates over the group, so the coverage values
    are computed once; the second pass over them is a plain aggregation.
    """
    key = ["region_level", "crop_group"]
    w = Window.partitionBy(*key)
    quart = F.percentile("range_covered", [0.25, 0.5, 0.75]).over(w)
    v = values.select(*key, F.col("range_covered").alias("v"), quart.alias("_q"))
    v = v.select(*key, "v", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    box = v.groupBy(*key).agg(
        F.count("*").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < lo_fence) | (F.col("v") > hi_fence)).alias("n_outliers"),
    )
    return box.select(*key, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def garden_size_histogram(counts: DataFrame, width: int = 1000, bins: int = 10) -> DataFrame:
    """Gardens per accession-count bin (lower, upper], the first bin also holding 0; larger counts drop."""
    spark = counts.sparkSession
    spine = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        ((F.col("id") - 1) * width).cast("bigint").alias("lower"),
        (F.col("id") * width).cast("bigint").alias("upper"),
    )
    binned = counts.where((F.col("n") >= 0) & (F.col("n") <= bins * width)).select(
        F.greatest(F.ceil(F.col("n") / width), F.lit(1)).cast("int").alias("bin")
    )
    per_bin = binned.groupBy("bin").agg(F.count("*").alias("n_gardens"))
    return spine.join(per_bin, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("n_gardens", F.lit(0)).cast("bigint").alias("n_gardens")
    )
