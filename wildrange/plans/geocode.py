"""Placing occurrences and accessions in provinces and ecoregions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildrange.operators.spatial import DEFAULT_CELL, build_index, layer_matches, locate

PROVINCE, ECOREGION, BORDER = "province", "ecoregion", "border"


def region_index(regions: DataFrame, layers=(PROVINCE, ECOREGION, BORDER), cell: float = DEFAULT_CELL) -> DataFrame:
    """Grid index over the region features of the given layers."""
    return build_index(regions.where(F.col("layer").isin(*layers)), cell)


def _level_rows(level: str, matches, with_code: bool):
    """Array of (region_level, region, eco_code) for a level's matches, or one NULL-region row."""
    rows = F.transform(
        matches,
        lambda m: F.struct(
            F.lit(level).alias("region_level"),
            m["name"].alias("region"),
            (m["eco_code"] if with_code else F.lit(None).cast("string")).alias("eco_code"),
        ),
    )
    empty = F.array(
        F.struct(
            F.lit(level).alias("region_level"),
            F.lit(None).cast("string").alias("region"),
            F.lit(None).cast("string").alias("eco_code"),
        )
    )
    return F.when(F.size(rows) > 0, rows).otherwise(empty)


def in_border_ecoregions(matches: str = "matches"):
    """Ecoregion matches of a point, kept only when the point is also in the border feature."""
    in_border = F.exists(matches, lambda m: m["layer"] == BORDER)
    return F.when(in_border, layer_matches(matches, ECOREGION)).otherwise(F.filter(matches, lambda m: F.lit(False)))


def region_rows():
    """Array of (region_level, region, eco_code) of a point placed by :func:`geocode_points`, NULL region when a level has none."""
    return F.concat(_level_rows(PROVINCE, F.col("province_matches"), False), _level_rows(ECOREGION, F.col("ecoregion_matches"), True))


def geocode_points(
    points: DataFrame,
    regions: DataFrame,
    lon: str,
    lat: str,
    cell: float = DEFAULT_CELL,
    index: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``points`` with ``province_matches`` and border-clipped ``ecoregion_matches`` arrays.

    ``index`` is a prebuilt :func:`region_index` of ``regions`` at ``cell``;
    without it the index is built in the same plan.
    """
    idx = index if index is not None else region_index(regions, cell=cell)
    located = locate(points, idx, lon, lat, cell)
    return located.withColumns(
        {"province_matches": layer_matches("matches", PROVINCE), "ecoregion_matches": in_border_ecoregions("matches")}
    ).drop("matches")


def occurrence_geocode_rows(
    filtered: DataFrame, regions: DataFrame, extra=(), index: DataFrame | None = None
) -> DataFrame:
    """One row per (occurrence, level, containing region), NULL region when a level has none.

    ``extra`` columns of the occurrence are carried along.
    """
    base = ["gbif_id", "species", "decimal_longitude", "decimal_latitude"]
    pts = filtered.select(*base, *[c for c in extra if c not in base])
    g = geocode_points(pts, regions, "decimal_longitude", "decimal_latitude", index=index)
    return g.select("gbif_id", "species", *extra, F.inline(region_rows()))


def occurrence_geocode(filtered: DataFrame, regions: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """``(gbif_id, species, region_level, region, eco_code)`` for filtered occurrences."""
    return occurrence_geocode_rows(filtered, regions, index=index).select("gbif_id", "species", "region_level", "region", "eco_code")


def point_region_join(compiled: DataFrame, regions: DataFrame) -> DataFrame:
    """Every accession with each province containing its point; unmatched or unlocated ones once with NULLs."""
    pts = compiled.select("acc_id", "longitude", "latitude")
    located = locate(pts, region_index(regions, layers=(PROVINCE,)), "longitude", "latitude")
    return located.select("acc_id", F.explode_outer("matches").alias("m")).select(
        "acc_id", F.col("m.feature_id").alias("feature_id"), F.col("m.name").alias("name")
    )


ACCESSION_GEO_COLUMNS = (
    "acc_id",
    "garden",
    "species",
    "variant",
    "latitude",
    "longitude",
    "country",
    "iucn_red_list",
    "province",
    "eco_name",
    "eco_code",
    "geo_province",
)


def accession_geocode(compiled: DataFrame, regions: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Accessions with province and ecoregion from their point; a province stated by the garden wins.

    One row per (accession, matched province or NULL, matched ecoregion or
    NULL); a point on a shared edge multiplies rows.
    """
    g = geocode_points(compiled, regions, "longitude", "latitude", index=index)
    prov = F.transform("province_matches", lambda m: m["name"])
    prov = F.when(F.size(prov) > 0, prov).otherwise(F.array(F.lit(None).cast("string")))
    eco = F.transform("ecoregion_matches", lambda m: F.struct(m["name"].alias("eco_name"), m["eco_code"].alias("eco_code")))
    eco = F.when(F.size(eco) > 0, eco).otherwise(
        F.array(F.struct(F.lit(None).cast("string").alias("eco_name"), F.lit(None).cast("string").alias("eco_code")))
    )
    rows = g.withColumn("geo_province", F.explode(prov)).select("*", F.inline(eco))
    return rows.withColumn("province", F.coalesce("province", "geo_province")).select(*ACCESSION_GEO_COLUMNS)


def geocode_audit(geocoded: DataFrame) -> DataFrame:
    """Per geocoded accession row: province without latitude, ecoregion without province, has latitude."""
    return geocoded.select(
        "acc_id",
        "geo_province",
        "eco_name",
        (F.col("province").isNotNull() & F.col("latitude").isNull()).alias("province_no_geo"),
        (F.col("eco_name").isNotNull() & F.col("province").isNull()).alias("ecoregion_no_province"),
        F.col("latitude").isNotNull().alias("has_latitude"),
    )
