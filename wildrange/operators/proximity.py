"""Points within a distance of each other on the globe, joined over cells and not pair by pair.

Positions are turned into points of a sphere in space, where a great-circle
distance is a chord. A grid of cubes then has no date line and no poles. The
cubes are so small that all points of one are near each other, so dense places
need no pairs. Two cubes are first judged by the boxes around their points:
most pairs of boxes are wholly within reach or wholly out of it, and only the
points of the rest are compared, against the points of still smaller cubes.

A row that is written out for each cube around it becomes up to 27. Spark doesn't
expect that when it chooses what to broadcast, so these joins are told to merge.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildrange.operators.components import component_roots
from wildrange.sinks import written

EARTH_KM = 6371.0088
AXES = ("x", "y", "z")
SPLIT = 8


def chord(km: float) -> float:
    """Straight-line length between two points ``km`` apart on the sphere."""
    return 2 * EARTH_KM * math.sin(min(km, math.pi * EARTH_KM) / (2 * EARTH_KM))


def arc(squared: Column) -> Column:
    """Great-circle distance in km for a squared chord."""
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(squared) / (2 * EARTH_KM), F.lit(1.0)))


def in_range(lon: str, lat: str) -> Column:
    """Whether a position lies on the globe; false for missing ones."""
    return F.coalesce(F.col(lon).between(-180, 180) & F.col(lat).between(-90, 90), F.lit(False))


def in_space(lon: str, lat: str) -> dict[str, Column]:
    """The point in space, in km from the middle of the earth."""
    a, b = F.radians(lon), F.radians(lat)
    return {"x": EARTH_KM * F.cos(b) * F.cos(a), "y": EARTH_KM * F.cos(b) * F.sin(a), "z": EARTH_KM * F.sin(b)}


def cube(side: float) -> Column:
    """The cube of a grid that holds a row's point."""
    return F.struct(*[F.floor(F.col(a) / side).alias(a) for a in AXES])


def around(cell: Column, half: bool = False) -> Column:
    """A cube and the 26 around it, or only those from itself on in the order of offsets."""
    steps = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1) if not half or (i, j, k) >= (0, 0, 0)]
    return F.array(*[F.struct(*[(cell[a] + s).alias(a) for a, s in zip(AXES, step, strict=True)]) for step in steps])


def boxed() -> list[Column]:
    """Aggregates for the box around a group's points, and one of them."""
    return [f(a).alias(f"{end}_{a}") for a in AXES for f, end in ((F.min, "lo"), (F.max, "hi"))] + [F.min(F.struct(*AXES)).alias("one")]


def _squared(parts: list[Column]) -> Column:
    return parts[0] * parts[0] + parts[1] * parts[1] + parts[2] * parts[2]


def least_gap(lo: str, hi: str, other_lo: str = "lo_{}", other_hi: str = "hi_{}") -> Column:
    """Squared distance between two boxes, given by the names of their bounds."""
    return _squared([F.greatest(F.lit(0.0), F.col(lo.format(a)) - F.col(other_hi.format(a)), F.col(other_lo.format(a)) - F.col(hi.format(a))) for a in AXES])


def largest_gap(lo: str, hi: str, other_lo: str = "lo_{}", other_hi: str = "hi_{}") -> Column:
    """Squared distance that no two points of two boxes exceed."""
    return _squared([F.greatest(F.col(hi.format(a)) - F.col(other_lo.format(a)), F.col(other_hi.format(a)) - F.col(lo.format(a))) for a in AXES])


def apart(a: str, b: str) -> Column:
    """Squared distance of two points, given by the names of their coordinates."""
    return _squared([F.col(a.format(x)) - F.col(b.format(x)) for x in AXES])


def reaching(left: DataFrame, points: DataFrame, limit: float, side: float) -> DataFrame:
    """The distinct ``link`` of ``left`` (``link, grp, cell, x, y, z``) with a point of ``points`` (``grp, cell, x, y, z``) in that cell within ``limit``."""
    small = points.withColumn("sub", cube(side / SPLIT))
    boxes = small.groupBy("grp", "cell", "sub").agg(*boxed())
    near = left.join(boxes, ["grp", "cell"]).where(least_gap("{}", "{}") <= limit**2).withColumn("sure", largest_gap("{}", "{}") <= limit**2)
    sure = near.where("sure").select("link").distinct()
    open_ = near.where(~F.col("sure")).join(sure, "link", "left_anti").select("link", "grp", "cell", "sub", *[F.col(a).alias(f"p_{a}") for a in AXES])
    return sure.union(open_.join(small, ["grp", "cell", "sub"]).where(apart("p_{}", "{}") <= limit**2).select("link").distinct())


def linked_cells(points: DataFrame, km: float) -> tuple[DataFrame, DataFrame]:
    """Connect the points of each group that are at most ``km`` apart, through chains of any length.

    Args:
        points: Has ``grp, x, y, z`` and any other columns.
        km: Great-circle distance that links two points.

    Returns:
        ``points`` with its ``cell``, written; and ``grp, cell, root`` with the
        box of each cell, where cells of equal ``grp`` and ``root`` are connected.
    """
    spark, limit = points.sparkSession, chord(km)
    side = limit / math.sqrt(3) * (1 - 1e-9)
    points = written(spark, points.withColumn("cell", cube(side)), "linked-points")
    # Cells go by number from here on: contraction joins every node many times over.
    cells = written(spark, points.groupBy("grp", "cell").agg(*boxed()).withColumn("id", F.monotonically_increasing_id()), "linked-cells")
    # Two cubes a side: cells within reach lie in the same or in neighbouring ones.
    wide = F.struct(*[F.floor(F.col("cell")[a] / 2).alias(a) for a in AXES])
    named = {c: f"a_{c}" for c in cells.columns if c != "grp"}
    left = cells.withColumnsRenamed(named).withColumn("own", F.struct(*[F.floor(F.col("a_cell")[a] / 2).alias(a) for a in AXES])).withColumn("wide", F.explode(around(F.col("own"), half=True)))
    pairs = left.hint("merge").join(cells.withColumn("wide", wide), ["grp", "wide"]).where((F.col("own") != F.col("wide")) | (F.col("a_cell") < F.col("cell")))
    near = pairs.where(least_gap("a_lo_{}", "a_hi_{}") <= limit**2)
    sure = (largest_gap("a_lo_{}", "a_hi_{}") <= limit**2) | (apart("a_one.{}", "one.{}") <= limit**2)
    places = [F.when(~F.col("sure"), F.col(c)).alias(c) for c in ("grp", "a_cell", "cell")]
    judged = written(spark, near.withColumn("sure", sure).select(F.col("a_id").alias("a"), F.col("id").alias("b"), "sure", *places), "linked-pairs")

    roots = written(spark, component_roots(judged.where("sure").select("a", "b")), "linked-roots")
    maybe = judged.where(~F.col("sure"))
    for end in ("a", "b"):
        maybe = maybe.join(roots.withColumnsRenamed({"node": end, "root": "known"}), end, "left").withColumn(end, F.coalesce("known", end)).drop("known")
    left = maybe.where(F.col("a") != F.col("b")).select(F.struct("a", "b").alias("link"), "grp", "a_cell", "cell")
    left = left.join(points.select("grp", F.col("cell").alias("a_cell"), *AXES), ["grp", "a_cell"])
    late = written(spark, reaching(left, points, limit, side).select("link.*"), "linked-late")
    # The links found late connect whole components.
    joined = component_roots(late).select(F.col("node").alias("root"), F.col("root").alias("last"))
    linked = cells.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id")).drop("id")
    return points, linked.join(joined, "root", "left").withColumn("root", F.coalesce("last", "root")).drop("last")


def nearest(queries: DataFrame, cells: DataFrame, points: DataFrame, k: int, first_km: float) -> DataFrame:
    """The ``k`` nearest of ``queries`` to each set of points, by its nearest point.

    The search widens ring by ring: a set is done once ``k`` queries lie within
    the ring, since none outside can be closer, and only the others go on.

    Args:
        queries: ``grp, id, x, y, z``.
        cells: ``grp, set, cell`` and the box of each cell of each set.
        points: ``grp, cell, x, y, z``; cells belong to one set each.
        first_km: Radius of the first ring; each next one is eight times as wide.

    Returns:
        ``set, id, distance_km, rank``; equal distances go by ``id``.
    """
    spark, found, km = queries.sparkSession, None, first_km
    while True:
        whole = km >= math.pi * EARTH_KM
        limit = chord(km)
        # A cell's corner point is at most a cell away from the point that is within the ring.
        side = limit + chord(first_km)
        ring = queries.withColumn("ring", F.explode(around(cube(side))))
        places = cells.withColumn("ring", F.struct(*[F.floor(F.col("one")[a] / side).alias(a) for a in AXES]))
        near = ring.hint("merge").join(places, ["grp", "ring"]).withColumns({"least": least_gap("{}", "{}"), "most": apart("{}", "one.{}")}).where(F.col("least") <= limit**2)
        bound = near.groupBy("set", "id").agg(F.min("most").alias("most")).withColumn("nth", F.row_number().over(Window.partitionBy("set").orderBy("most", "id")))
        bound = bound.where(F.col("nth") == k).select("set", F.col("most").alias("bound"))
        close = near.join(bound, "set", "left").where(F.col("bound").isNull() | (F.col("least") <= F.col("bound") * (1 + 1e-9)))
        close = close.select("grp", "set", "id", "cell", *[F.col(a).alias(f"q_{a}") for a in AXES])
        exact = close.join(points.select("grp", "cell", *AXES), ["grp", "cell"]).groupBy("set", "id").agg(F.min(apart("q_{}", "{}")).alias("squared"))
        order = Window.partitionBy("set").orderBy("squared", "id")
        ranked = exact.where(F.col("squared") <= limit**2 * (1 + 1e-12)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = written(spark, ranked.select("set", "id", arc(F.col("squared")).alias("distance_km"), "rank"), "nearest")
        done = ranked if whole else ranked.join(ranked.where(F.col("rank") == k).select("set"), "set", "left_semi")
        found = done if found is None else found.unionByName(done)
        if whole:
            return found
        cells = written(spark, cells.join(done.select("set").distinct(), "set", "left_anti"), "nearest-open")
        if cells.isEmpty():
            return found
        km *= 8
