"""Convex hull area per key, reduced in stages so no key's points meet in one task.

Points strictly inside the quadrilateral of a key's extreme points are
dropped first with built-in expressions. The hull of a union is the hull of
the hulls of its parts, so hulls are
built per map partition (a running hull per key over the partition's Arrow
batches), then again after a shuffle on (key, salt), then per key. Each
stage passes on only hull vertices, so the last stage of even a very large
key sees at most ``SALTS`` small hulls.

Every stage is a ``mapInPandas`` over hash-partitioned data that reduces all
keys of a partition in one call; a grouped Pandas function would pay one
call per (key, salt) group, which dominates when keys are many and small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALTS = 32


def _cross(o, a, b) -> float:
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def _chain(points: list) -> list:
    out: list = []
    for p in points:
        while len(out) >= 2 and _cross(out[-2], out[-1], p) <= 0:
            out.pop()
        out.append(p)
    return out


def hull_vertices(xy: np.ndarray) -> np.ndarray:
    """Vertices of the convex hull of the points (Andrew's monotone chain), collinear points dropped."""
    pts = np.unique(np.asarray(xy, dtype=float).reshape(-1, 2), axis=0)
    if len(pts) <= 2:
        return pts
    seq = list(map(tuple, pts.tolist()))
    lower = _chain(seq)
    upper = _chain(seq[::-1])
    return np.array(lower[:-1] + upper[:-1], dtype=float).reshape(-1, 2)


def polygon_area_xy(v: np.ndarray) -> float:
    """Shoelace area of a simple polygon given by its vertices in order."""
    if len(v) < 3:
        return 0.0
    x, y = v[:, 0], v[:, 1]
    return float(abs(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1))) / 2)


def _hulls_by_key(batches: Iterator[pd.DataFrame]) -> dict:
    """Running hull per key over a partition's batches."""
    hulls: dict = {}
    for pdf in batches:
        if pdf.empty:
            continue
        for key, g in pdf.groupby("key", sort=False, dropna=False):
            pts = g[["x", "y"]].to_numpy(dtype=float)
            if key in hulls:
                pts = np.vstack([hulls[key], pts])
            hulls[key] = hull_vertices(pts)
    return hulls


def _partition_hulls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hulls = _hulls_by_key(batches)
    if hulls:
        keys, xs, ys = [], [], []
        for key, v in hulls.items():
            keys.extend([key] * len(v))
            xs.extend(v[:, 0].tolist())
            ys.extend(v[:, 1].tolist())
        yield pd.DataFrame({"key": keys, "x": xs, "y": ys})


def _partition_areas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hulls = _hulls_by_key(batches)
    if hulls:
        yield pd.DataFrame({"key": list(hulls), "hull_area": [polygon_area_xy(v) for v in hulls.values()]})


def _drop_inner_points(pts: DataFrame) -> DataFrame:
    """Drop points strictly inside the quadrilateral of each key's extreme points (Akl-Toussaint).

    The leftmost, lowest, rightmost and highest points of a key are points of
    the set, so anything strictly inside their quadrilateral is strictly
    inside the hull and cannot be a vertex. The test runs on the JVM; only
    the points near the hull reach Python. A degenerate quadrilateral has a
    zero cross product on some side, so it drops nothing. The extremes have
    one row per key; adaptive execution broadcasts them when they are small.
    """
    p = F.struct("x", "y")
    ext = pts.groupBy("key").agg(
        F.min_by(p, "x").alias("_l"), F.min_by(p, "y").alias("_b"), F.max_by(p, "x").alias("_r"), F.max_by(p, "y").alias("_t")
    )

    def left_of(a: str, b: str):
        ax, ay, bx, by = F.col(f"{a}.x"), F.col(f"{a}.y"), F.col(f"{b}.x"), F.col(f"{b}.y")
        return (bx - ax) * (F.col("y") - ay) - (by - ay) * (F.col("x") - ax) > 0

    inner = left_of("_l", "_b") & left_of("_b", "_r") & left_of("_r", "_t") & left_of("_t", "_l")
    ext = ext.withColumnRenamed("key", "_k")
    return pts.join(ext, pts["key"].eqNullSafe(ext["_k"])).where(~inner).select("key", "x", "y")


def hull_area(points: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """``(key, hull_area)``: planar area of the convex hull of each key's points (0 below a triangle).

    Keys whose points are all NULL get no row.
    """
    key_type = points.schema[key].dataType
    schema = T.StructType(
        [T.StructField("key", key_type), T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]
    )
    area_schema = T.StructType([T.StructField("key", key_type), T.StructField("hull_area", T.DoubleType())])
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(key).alias("key"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    per_partition = _drop_inner_points(pts).mapInPandas(_partition_hulls, schema)
    # A hot key's partial hulls spread over SALTS tasks before they meet.
    salt = F.pmod(F.xxhash64("x", "y"), F.lit(SALTS))
    per_salt = per_partition.repartition("key", salt).mapInPandas(_partition_hulls, schema)
    return per_salt.repartition("key").mapInPandas(_partition_areas, area_schema).withColumnRenamed("key", key)
