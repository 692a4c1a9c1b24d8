"""Exact set-similarity joins by prefix filtering.

Comparing every pair of sets is quadratic. Instead, elements are ordered
globally from rarest to most common and each set keeps a short prefix of its
ordered elements: two sets reaching the similarity threshold must share an
element within their prefixes (Chaudhuri, Ganti and Kaushik, "A Primitive
Operator for Similarity Joins in Data Cleaning", 2006). Candidate pairs come
from an equi-join of prefixes on the element; because rare elements come
first, the common ones that would form large groups rarely enter a prefix.
Candidates are then verified with exact intersection counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranked(members: DataFrame) -> DataFrame:
    """(set_id, elem, size, pos) with pos the 1-based place of elem in the set's rare-first order."""
    freq = members.groupBy("elem").agg(F.count("*").alias("_df"))
    rows = members.join(freq, "elem")
    by_set = Window.partitionBy("set_id")
    ordered = by_set.orderBy("_df", "elem")
    return rows.select(
        "set_id", "elem", F.count("*").over(by_set).alias("size"), F.row_number().over(ordered).alias("pos")
    )


def _candidates(ranked: DataFrame, prefix_len: Column) -> DataFrame:
    prefix = ranked.where(F.col("pos") <= prefix_len).select("set_id", "elem")
    a = prefix.withColumnRenamed("set_id", "a")
    b = prefix.withColumnRenamed("set_id", "b")
    return a.join(b, "elem").where(F.col("a") < F.col("b")).select("a", "b").distinct()


def _verify(cands: DataFrame, members: DataFrame, sizes: DataFrame) -> DataFrame:
    ma = members.withColumnRenamed("set_id", "a")
    mb = members.withColumnRenamed("set_id", "b")
    shared = cands.join(ma, "a").join(mb, ["b", "elem"]).groupBy("a", "b").agg(F.count("*").alias("shared"))
    sa = sizes.withColumnsRenamed({"set_id": "a", "size": "size_a"})
    sb = sizes.withColumnsRenamed({"set_id": "b", "size": "size_b"})
    return shared.join(sa, "a").join(sb, "b")


def jaccard_join(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a < b`` of sets with Jaccard index >= ``threshold`` (> 0).

    ``members`` holds distinct ``(set_id, elem)`` rows. Returns
    ``a, b, shared, union_size, jaccard``. A prefix of length
    ``size - ceil(threshold * size) + 1`` is enough for this threshold.
    """
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    ranked = _ranked(members)
    need = F.ceil(F.col("size") * F.lit(threshold) - F.lit(1e-9))
    cands = _candidates(ranked, F.col("size") - need + 1)
    sizes = ranked.select("set_id", "size").distinct()
    v = _verify(cands, members, sizes)
    v = v.withColumn("union_size", F.col("size_a") + F.col("size_b") - F.col("shared"))
    v = v.withColumn("jaccard", F.col("shared") / F.col("union_size"))
    return v.where(F.col("jaccard") >= threshold).select("a", "b", "shared", "union_size", "jaccard")


def overlap_join(members: DataFrame, min_shared: int) -> DataFrame:
    """Pairs ``a < b`` of sets sharing at least ``min_shared`` (>= 1) elements, with the count.

    Sets smaller than ``min_shared`` cannot qualify; the others keep a prefix
    of ``size - min_shared + 1`` elements.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    ranked = _ranked(members).where(F.col("size") >= min_shared)
    cands = _candidates(ranked, F.col("size") - min_shared + 1)
    sizes = ranked.select("set_id", "size").distinct()
    v = _verify(cands, members, sizes)
    return v.where(F.col("shared") >= min_shared).select("a", "b", "shared")
