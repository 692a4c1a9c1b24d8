"""Wild populations, which of them gardens have collected from, and who holds the nearest accessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildrange.operators.proximity import AXES, around, chord, in_range, in_space, least_gap, linked_cells, nearest, reaching
from wildrange.sinks import written


class Populations:
    """Occurrences of checklist taxa in populations: points at most ``link_km`` apart are connected.

    ``filtered`` are the accepted occurrences and ``compiled`` the typed accessions.
    Points and accessions without a position on the globe take no part.
    """

    def __init__(self, filtered: DataFrame, checklist: DataFrame, compiled: DataFrame, link_km: float = 10.0):
        self.spark, self.link_km = filtered.sparkSession, link_km
        groups = checklist.select("species", "crop_group")
        rows = filtered.join(groups, "species").where(in_range("decimal_longitude", "decimal_latitude"))
        # Points at equal coordinates are one from here on.
        places = rows.groupBy(F.col("species").alias("grp"), "decimal_longitude", "decimal_latitude").agg(
            F.min("gbif_id").alias("first_id"), F.count("*").alias("many"), F.max("event_ts").alias("last_seen"), F.first("crop_group").alias("crop_group")
        )
        self.points, linked = linked_cells(places.withColumns(in_space("decimal_longitude", "decimal_latitude")), link_km)
        sums = self.points.groupBy("grp", "cell").agg(F.min("first_id").alias("first_id"), F.sum("many").alias("many"), F.max("last_seen").alias("last_seen"), F.first("crop_group").alias("crop_group"))
        whole = linked.select("grp", "cell", "root").join(sums, ["grp", "cell"]).groupBy("grp", "root").agg(
            F.min("first_id").alias("population"), F.first("crop_group").alias("crop_group"), F.sum("many").alias("n_occurrences"), F.max("last_seen").alias("last_seen")
        )
        self.whole = written(self.spark, whole, "populations")
        self.cells = written(self.spark, linked.join(self.whole.select("root", F.col("population").alias("set")), "root").drop("root"), "population-cells")
        located = compiled.where(in_range("longitude", "latitude")).select(F.col("species").alias("grp"), F.col("acc_id").alias("id"), "garden", *[c.alias(a) for a, c in in_space("longitude", "latitude").items()])
        self.accessions = written(self.spark, located.join(self.whole.select("grp").distinct(), "grp", "left_semi"), "population-accessions")

    def gaps(self) -> DataFrame:
        """One row per population: its taxon, points and latest record, and the accessions at most ``link_km`` from any of its points."""
        limit = chord(self.link_km)
        side = limit + limit
        wide = F.struct(*[F.floor(F.col("one")[a] / side).alias(a) for a in AXES])
        own = F.struct(*[F.floor(F.col(a) / side).alias(a) for a in AXES])
        near = self.accessions.withColumn("wide", F.explode(around(own))).hint("merge").join(self.cells.withColumn("wide", wide), ["grp", "wide"]).where(least_gap("{}", "{}") <= limit**2)
        left = near.select(F.struct("set", "id").alias("link"), "grp", "cell", *AXES)
        held = reaching(left, self.points, limit, limit / 2).groupBy(F.col("link.set").alias("population")).agg(F.count("*").alias("n_accessions"))
        rows = self.whole.join(held, "population", "left").withColumn("n_accessions", F.coalesce("n_accessions", F.lit(0)).cast("bigint"))
        return rows.select("population", F.col("grp").alias("species"), "crop_group", F.col("n_occurrences").cast("bigint").alias("n_occurrences"), "last_seen", "n_accessions", (F.col("n_accessions") > 0).alias("collected"))

    def nearest_collections(self, k: int = 5) -> DataFrame:
        """For each population without an accession, the ``k`` nearest accessions of its taxon; one row of NULLs if the taxon has none."""
        open_ = written(self.spark, self.gaps().where(~F.col("collected")).select("population", "species"), "populations-uncollected")
        cells = self.cells.join(open_.select(F.col("population").alias("set")), "set", "left_semi")
        found = nearest(self.accessions.drop("garden"), cells, self.points, k, self.link_km * 8)
        gardens = self.accessions.select("id", "garden")
        held = found.join(gardens, "id").select(F.col("set").alias("population"), F.col("rank").cast("int"), F.col("id").alias("acc_id"), "garden", "distance_km")
        return open_.join(held, "population", "left").select("population", "species", "rank", "acc_id", "garden", "distance_km")
