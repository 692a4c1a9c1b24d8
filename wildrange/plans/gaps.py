"""Gap tables: native ranges outer-joined with geocoded accessions.

A gap-table row is one of: a located accession (region and garden set), a
native region with no accession (a gap), an accession of unknown origin
(region NULL), or the placeholder of a checklist taxon with no known range.

The join matches NULL region to NULL region: a rangeless taxon's placeholder
merges with its unlocated accessions. Group and crop come from the checklist only.

The range side is unique on (species, region), so the full outer join is
written as a left join from the accessions plus the range rows that no
accession matched. Unlike a full outer join, both halves can use a broadcast
of the range side or a shuffle join whose skewed partitions adaptive
execution can split. The range is derived from the whole occurrence build, so
its size is not probed in advance (that would run the build twice): adaptive
execution measures it after its shuffle and switches to a broadcast only
when it is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildrange.plans.accessions import checklist_species

PROVINCE_COLUMNS = (
    "species",
    "province",
    "crop_group",
    "crop",
    "in_range",
    "acc_id",
    "garden",
    "variant",
    "latitude",
    "longitude",
    "country",
    "iucn_red_list",
    "eco_name",
    "eco_code",
)

ECOREGION_COLUMNS = (
    "species",
    "eco_name",
    "crop_group",
    "crop",
    "in_range",
    "acc_id",
    "garden",
    "variant",
    "latitude",
    "longitude",
    "country",
    "iucn_red_list",
    "province",
    "eco_code",
)


def gap_table(native: DataFrame, accessions: DataFrame, checklist: DataFrame, level: str) -> DataFrame:
    """Gap table at ``level`` ('province' or 'ecoregion') from a native range and geocoded accessions."""
    region = "province" if level == "province" else "eco_name"
    columns = PROVINCE_COLUMNS if level == "province" else ECOREGION_COLUMNS
    rng = native.where(F.col("region_level") == level).select(
        F.col("species").alias("_r_species"),
        F.col("region").alias("_r_region"),
        F.col("region").isNotNull().alias("_r_in_range"),
    )
    rng_side = rng
    acc = accessions
    cond = (acc["species"] == rng_side["_r_species"]) & acc[region].eqNullSafe(rng_side["_r_region"])
    matched = acc.join(rng_side, cond, "left").withColumn("in_range", F.coalesce("_r_in_range", F.lit(False)))
    matched = matched.drop("_r_species", "_r_region", "_r_in_range")

    acc_keys = acc.select(F.col("species").alias("_a_species"), F.col(region).alias("_a_region")).distinct()
    lonely = rng.join(
        acc_keys,
        (rng["_r_species"] == acc_keys["_a_species"]) & rng["_r_region"].eqNullSafe(acc_keys["_a_region"]),
        "left_anti",
    )
    null = F.lit(None)
    range_only = lonely.select(
        F.col("_r_species").alias("species"),
        F.col("_r_region").alias(region),
        F.col("_r_in_range").alias("in_range"),
        *[null.cast(t).alias(c) for c, t in _accession_types(acc, exclude=("species", region))],
    )
    rows = matched.unionByName(range_only)
    groups = checklist_species(checklist)
    return rows.join(groups, "species", "left").select(*columns)


def _accession_types(acc: DataFrame, exclude) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in acc.schema.fields if f.name not in exclude]


def gap_table_province(native: DataFrame, accessions: DataFrame, checklist: DataFrame) -> DataFrame:
    """Province gap table: range by province outer-joined with accessions on (species, province)."""
    return gap_table(native, accessions.drop("geo_province"), checklist, "province")


def gap_table_ecoregion(native: DataFrame, accessions: DataFrame, checklist: DataFrame) -> DataFrame:
    """Ecoregion gap table: range by ecoregion outer-joined with accessions on (species, eco_name)."""
    return gap_table(native, accessions.drop("geo_province"), checklist, "ecoregion")


def gap_rows(province: DataFrame, ecoregion: DataFrame) -> DataFrame:
    """Both gap tables as one, tagged by level, with the region in one column."""
    parts = [
        gap.select(
            F.lit(level).alias("region_level"), "species", F.col(region).alias("region"), "crop_group", "crop", "in_range", "acc_id", "garden", "country"
        )
        for level, region, gap in (("province", "province", province), ("ecoregion", "eco_name", ecoregion))
    ]
    return parts[0].unionByName(parts[1])


def gap_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that ``before`` and ``after`` hold a different number of times, NULLs being equal.

    ``change`` is 'added' where ``after`` has more, and ``n_rows`` the difference.
    """
    both = after.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1)))
    moved = both.groupBy(*after.columns).agg(F.sum("n").alias("n")).where("n <> 0")
    change = F.when(F.col("n") > 0, "added").otherwise("removed").alias("change")
    return moved.select(change, *after.columns, F.abs("n").cast("bigint").alias("n_rows"))


def domestic(gap: DataFrame, country: str | None = "Canada") -> DataFrame:
    """Rows of the given country or with no country; all rows when ``country`` is None.

    Applied after the join, so a native region matched only by foreign
    accessions drops out of the filtered table.
    """
    if country is None:
        return gap
    return gap.where((F.col("country") == country) | F.col("country").isNull())
