"""MinHash signatures and banded locality-sensitive hashing for Jaccard similarity.

A set's signature holds, for each of ``n_hashes`` seeded hash functions, the
smallest hash of its elements; two signatures agree in a position with
probability equal to the sets' Jaccard index (Broder, "On the resemblance
and containment of documents", 1997). Signatures are built with one
aggregation whose partial step runs map-side. Bands of ``rows`` positions
are hashed into buckets, and sets sharing a bucket become candidates, so
pairs that are far below the threshold are never formed.

With 512 hashes the estimate's standard deviation is at most 0.022. Bands are as
long as they can be while a pair at the threshold still becomes a candidate
with a probability of at least 0.999.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def signatures(members: DataFrame, n_hashes: int = 512, seed: int = 17) -> DataFrame:
    """``(set_id, sig)`` with ``sig`` an array of ``n_hashes`` minimum hashes."""
    hashed = members.select(
        "set_id",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(n_hashes - 1)), lambda i: F.xxhash64(F.lit(seed), i, F.col("elem")))
        ).alias("i", "h"),
    )
    mins = hashed.groupBy("set_id", "i").agg(F.min("h").alias("h"))
    return mins.groupBy("set_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "h"))), lambda s: s["h"]).alias("sig")
    )


def band_rows(threshold: float, n_hashes: int, missed: float = 0.001) -> int:
    """Most positions in a band with which a pair at ``threshold`` is missed with probability ``missed`` at most."""
    rows = 1
    while rows < 16 and (1 - threshold ** (rows + 1)) ** (n_hashes // (rows + 1)) <= missed:
        rows += 1
    return rows


def minhash_similar_pairs(members: DataFrame, threshold: float, n_hashes: int = 512) -> DataFrame:
    """Pairs ``a < b`` whose estimated Jaccard index is at least ``threshold``; returns ``a, b, jaccard``."""
    sig, rows = signatures(members, n_hashes), band_rows(threshold, n_hashes)
    bands = n_hashes // rows
    banded = sig.select(
        "set_id",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))
        ).alias("band", "bucket"),
    )
    a = banded.withColumnRenamed("set_id", "a")
    b = banded.withColumnRenamed("set_id", "b")
    cands = a.join(b, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    sa = sig.withColumnsRenamed({"set_id": "a", "sig": "sa"})
    sb = sig.withColumnsRenamed({"set_id": "b", "sig": "sb"})
    est = cands.join(sa, "a").join(sb, "b").select(
        "a",
        "b",
        (
            F.aggregate(F.zip_with("sa", "sb", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda acc, v: acc + v)
            / F.lit(n_hashes)
        ).alias("jaccard"),
    )
    return est.where(F.col("jaccard") >= threshold)
