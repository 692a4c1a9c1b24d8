"""Where checklist taxa lose their occurrence records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildrange.plans.occurrences import ACCEPTED_BASES


def occurrence_attrition(current: DataFrame, key_set: DataFrame, geocoded: DataFrame, checklist: DataFrame) -> DataFrame:
    """Records of each checklist taxon left after each check of the occurrence filter, and after geocoding.

    ``lost_at`` names the first count that is zero; it is NULL for a taxon with
    records in a province and in an ecoregion.
    """
    keys = key_set.select("taxon_key", F.lit(True).alias("wanted"))
    checks = {
        "n_wanted": F.col("wanted"),
        "n_basis": F.col("basis_of_record").isin(*ACCEPTED_BASES),
        "n_country": F.col("country_code") == "CA",
        "n_coordinates": F.col("has_coordinate") & F.col("decimal_longitude").isNotNull() & F.col("decimal_latitude").isNotNull(),
        "n_no_issue": ~F.col("has_geospatial_issue"),
    }
    passed, counts = F.lit(True), [F.count("*").alias("n_records")]
    for name, check in checks.items():
        passed = passed & F.coalesce(check, F.lit(False))
        counts.append(F.count_if(passed).alias(name))
    left = current.where("species is not null").join(keys, "taxon_key", "left").groupBy("species").agg(*counts)
    placed = geocoded.where("region is not null").select("gbif_id", "species", "region_level").distinct()
    regions = placed.groupBy("species").agg(
        *[F.count_if(F.col("region_level") == level).alias(f"n_{level}") for level in ("province", "ecoregion")]
    )
    names = ["n_records", *checks, "n_province", "n_ecoregion"]
    rows = checklist.select("species").join(left, "species", "left").join(regions, "species", "left").fillna(0, names)
    return rows.select("species", *names, F.coalesce(*[F.when(F.col(n) == 0, F.lit(n)) for n in names]).alias("lost_at"))
