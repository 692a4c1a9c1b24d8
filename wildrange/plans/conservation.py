"""How completely gardens conserve each wild relative: by number, by place and by ecoregion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildrange.operators.proximity import around, chord, cube, in_range, in_space, reaching
from wildrange.plans.gaps import domestic
from wildrange.sinks import written


def _share(part: str, whole: str) -> Column:
    """``part`` of ``whole``; nothing of nothing is 0."""
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def cells_near_accessions(cells: DataFrame, accessions: DataFrame, km: float) -> DataFrame:
    """The ``species, cx, cy`` of ``cells`` whose centre is at most ``km`` from an accession of that species."""
    limit = chord(km)
    centres = cells.withColumns({"lon": (F.col("cx") + 0.5) / 10, "lat": (F.col("cy") + 0.5) / 10}).withColumns(in_space("lon", "lat"))
    located = accessions.where(in_range("longitude", "latitude")).select("species", "longitude", "latitude").distinct().withColumns(in_space("longitude", "latitude"))
    points = located.select(F.col("species").alias("grp"), cube(limit).alias("cell"), "x", "y", "z")
    # The cubes around accessions are written out, not those around each of the many more cells.
    places = points.select("grp", "cell").distinct().withColumn("own", F.explode(around(F.col("cell"))))
    left = centres.withColumns({"grp": F.col("species"), "own": cube(limit)}).join(places.hint("merge"), ["grp", "own"]).select(F.struct("species", "cx", "cy").alias("link"), "grp", "cell", "x", "y", "z")
    # An accession may lie in reach by way of several cubes.
    return reaching(left, points, limit, limit).select("link.*").distinct()


def conservation_score(filtered: DataFrame, native: DataFrame, accessions: DataFrame, accessions_geo: DataFrame, checklist: DataFrame, buffer_km: float = 50.0) -> DataFrame:
    """One row per checklist taxon with its three shares, their mean in percent and its priority for collecting.

    * sampling: accessions among all its accessions and wild records;
    * geographic: its occupied 0.1-degree cells with an accession at most ``buffer_km`` from their centre;
    * ecological: its native ecoregions that an accession comes from.

    ``accessions`` are the typed accession rows, ``accessions_geo`` the geocoded
    ones. Only those from Canada or from an unknown country count.
    """
    own, own_geo = domestic(accessions), domestic(accessions_geo)
    records = filtered.join(checklist.select("species"), "species", "left_semi").where(in_range("decimal_longitude", "decimal_latitude"))
    by_cell = records.groupBy("species", F.floor(F.col("decimal_longitude") * 10).alias("cx"), F.floor(F.col("decimal_latitude") * 10).alias("cy")).agg(F.count("*").alias("n"))
    by_cell = written(filtered.sparkSession, by_cell, "conservation-cells")
    near = cells_near_accessions(by_cell.select("species", "cx", "cy"), own, buffer_km)
    wild = by_cell.groupBy("species").agg(F.sum("n").alias("n_records"), F.count("*").alias("n_cells"))
    ecoregions = native.where((F.col("region_level") == "ecoregion") & F.col("region").isNotNull()).select("species", "region").distinct()
    held = ecoregions.join(own_geo.select("species", F.col("eco_name").alias("region")), ["species", "region"], "left_semi")

    parts = [
        wild,
        own.groupBy("species").agg(F.count("*").alias("n_accessions")),
        near.groupBy("species").agg(F.count("*").alias("n_near")),
        ecoregions.groupBy("species").agg(F.count("*").alias("n_eco")),
        held.groupBy("species").agg(F.count("*").alias("n_eco_held")),
    ]
    rows = checklist.select("species", "crop_group")
    for part in parts:
        rows = rows.join(part, "species", "left")
    rows = rows.fillna(0, ["n_records", "n_accessions"]).withColumn("n_all", F.col("n_accessions") + F.col("n_records"))
    rows = rows.withColumns({"sampling": _share("n_accessions", "n_all"), "geographic": _share("n_near", "n_cells"), "ecological": _share("n_eco_held", "n_eco")})
    rows = rows.withColumn("score", F.round(100 * (F.col("sampling") + F.col("geographic") + F.col("ecological")) / 3, 4))
    priority = F.when(F.col("score") < 25, "high").when(F.col("score") < 50, "medium").when(F.col("score") < 75, "low").otherwise("sufficient")
    return rows.select("species", "crop_group", "n_records", "n_accessions", "sampling", "geographic", "ecological", "score", priority.alias("priority"))
