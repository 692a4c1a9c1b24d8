"""Richness of regions and grid cells beyond plain counts: for equal numbers of records, and against chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def richness_at_equal_effort(pair_counts: DataFrame, checklist: DataFrame, effort: int = 100) -> DataFrame:
    """Species expected among ``effort`` records drawn from each region, and an estimate of all its species.

    ``pair_counts`` has the records ``n`` of each ``species, region_level, region``.
    A species with n of N records is missed with probability C(N-n, effort) / C(N, effort),
    which depends on n only, so it is worked out once for each count and not for each species.
    """
    counts = pair_counts.where(F.col("region").isNotNull()).join(checklist.select("species"), "species", "left_semi")
    histogram = counts.groupBy("region_level", "region", "n").agg(F.count("*").alias("many"))
    totals = histogram.groupBy("region_level", "region").agg(
        F.sum(F.col("n") * F.col("many")).alias("n_records"),
        F.sum("many").alias("n_species"),
        F.coalesce(F.sum(F.when(F.col("n") == 1, F.col("many"))), F.lit(0)).alias("once"),
        F.coalesce(F.sum(F.when(F.col("n") == 2, F.col("many"))), F.lit(0)).alias("twice"),
    )
    rest = F.col("n_records") - F.col("n")
    missed = F.aggregate(F.sequence(F.lit(0), F.lit(effort - 1)), F.lit(1.0), lambda p, i: p * F.greatest(rest - i, F.lit(0)) / (F.col("n_records") - i))
    enough = histogram.join(totals.select("region_level", "region", "n_records"), ["region_level", "region"]).where(F.col("n_records") >= effort)
    expected = enough.groupBy("region_level", "region").agg(F.sum(F.col("many") * (1 - missed)).alias("expected_species"))
    estimated = F.col("n_species") + F.col("once") * (F.col("once") - 1) / (2 * (F.col("twice") + 1))
    return totals.join(expected, ["region_level", "region"], "left").select(
        "region_level", "region", "n_records", "n_species", "expected_species", estimated.cast("double").alias("estimated_species")
    )


class CellMap:
    """Values on a grid and, for each cell, which cells are around it; ``z`` says how unusual each neighbourhood's sum is."""

    def __init__(self, lon: np.ndarray, lat: np.ndarray, values: np.ndarray):
        place = {cell: i for i, cell in enumerate(zip(lon.tolist(), lat.tolist(), strict=True))}
        steps = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        # Cells that aren't there point to one more value, which is zero.
        self.around = np.array([[place.get((x + i, y + j), len(values)) for i, j in steps] for x, y in place], np.int64).reshape(-1, 9)
        self.values, n = values.astype(float), len(values)
        self.members = (self.around < n).sum(axis=1)
        self.mean = self.values.mean() if n else 0.0
        self.spread = (self.values.std() if n else 0.0) * np.sqrt(self.members * (n - self.members) / max(1, n - 1))

    def z(self, values: np.ndarray) -> np.ndarray:
        """Score of each cell, NaN where all cells are in the neighbourhood or all values are equal."""
        sums = np.append(values, 0.0)[self.around].sum(axis=1)
        return np.divide(sums - self.members * self.mean, self.spread, out=np.full(len(values), np.nan), where=self.spread > 0)


def richness_clusters(grid: DataFrame, deals: int = 9999, seed: int = 0) -> DataFrame:
    """Cells whose neighbourhood is richer than chance would have it.

    The values of all cells are dealt out anew ``deals`` times; a cell's ``p_value`` is the
    share of deals whose highest score anywhere on the map reaches its own, so about 5% of
    random maps have any cell with a value up to 0.05. The deals run as Spark tasks. Each
    needs the whole map, which has 64,800 cells of one degree at most.
    """
    spark = grid.sparkSession
    cells = grid.select("cell_lon", "cell_lat", "n_species").toPandas().sort_values(["cell_lon", "cell_lat"], ignore_index=True)
    chart = CellMap(*(cells[c].to_numpy() for c in ("cell_lon", "cell_lat", "n_species")))
    scores = chart.z(chart.values)
    levels = np.unique(scores[~np.isnan(scores)])

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            highest = [np.nanmax(chart.z(np.random.default_rng([seed, i]).permutation(chart.values))) for i in rows["id"]]
            # How many of the map's own scores each deal reaches; the least difference is rounding.
            yield pd.DataFrame({"reached": np.searchsorted(levels, np.array(highest) + 1e-9, side="right")})

    reached = np.zeros(len(levels) + 1, np.int64)
    if len(levels):
        for row in spark.range(deals).repartition(32).mapInPandas(deal, "reached long").groupBy("reached").count().collect():
            reached[row["reached"]] = row["count"]
    share = reached[::-1].cumsum()[::-1][1:] / deals
    known = ~np.isnan(scores)
    cells["z"], cells["p_value"] = np.round(scores, 6), np.nan
    cells.loc[known, "p_value"] = share[np.searchsorted(levels, scores[known])]
    rows = [(int(x), int(y), int(n), *(None if np.isnan(v) else float(v) for v in (z, p))) for x, y, n, z, p in cells.itertuples(index=False)]
    return spark.createDataFrame(rows, "cell_lon int, cell_lat int, n_species bigint, z double, p_value double")
