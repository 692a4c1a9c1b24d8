"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has a bit for each bit of a 64-bit shingle hash: 1 where over
half of the document's shingles have it (Charikar, 2002). To find the pairs
within ``max_bits`` differing bits without comparing all of them, fingerprints
are split into twice as many blocks as bits may differ. Two fingerprints within
the limit then agree in full on at least half of the blocks, so each goes to one
bucket for every half of the blocks, and only members of a bucket are compared
(Manku, Jain and Das Sarma, 2007).

Only distinct fingerprints are compared, so exact copies cost one comparison.
A bucket yields a spanning forest of its links, never all of its pairs, and a
bucket with very many members is compared in blocks of bounded size by several
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildrange.operators.components import component_roots
from wildrange.sinks import written
from wildrange.sources.tables import read_table

BLOCK_MEMBERS = 4096


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles; 0 where it has no word.

    Words are split at ASCII white space after A-Z are lower-cased. Repeated
    shingles count each time; a text with fewer words is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split() if isinstance(text, str) else []
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits`` for every row of ``docs``, with the fingerprint as a signed long."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            bits = np.fromiter((fingerprint(t, shingle_words) for t in rows["text"]), np.uint64, len(rows))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "bits": bits.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(add, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def spanning_links(members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected among ``members`` by steps of at most ``max_bits`` bits, one less than each component has members."""
    left, a, b = members, [], []
    while len(left) > 1:
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            near = np.bitwise_count(frontier[:256, None] ^ left[None, :]) <= max_bits
            hit = near.any(axis=0)
            a.append(frontier[near.argmax(axis=0)[hit]])
            b.append(left[hit])
            frontier, left = np.concatenate([frontier[256:], left[hit]]), left[~hit]
    return (np.concatenate(a), np.concatenate(b)) if a else (members[:0], members[:0])


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``bits`` at most ``max_bits`` apart."""
    blocks = max(1, 2 * max_bits)
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    fields = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [sum(some) for some in combinations(fields, blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "part"))
    large = keyed.groupBy("mask", "part").count().where(F.col("count") > BLOCK_MEMBERS)
    share = F.ceil(F.col("count") / F.lit(BLOCK_MEMBERS // 2)).cast("int")
    own = F.pmod(F.xxhash64("bits"), share).cast("int")
    every = F.when(F.col("count").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), share - 1))
    dealt = (
        keyed.join(large, ["mask", "part"], "left")
        .select("mask", "part", "bits", F.coalesce(own, F.lit(0)).alias("own"), F.explode(every).alias("other"))
        .select(F.xxhash64("mask", "part", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "bits")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for rows in batches:
            bucket = np.concatenate([kept[0], rows["bucket"].to_numpy()])
            bits = np.concatenate([kept[1], rows["bits"].to_numpy().view(np.uint64)])
            last = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            kept = (bucket[last:], bits[last:])
            yield linked(bucket[:last], bits[:last])
        yield linked(*kept)

    def linked(bucket: np.ndarray, bits: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1)) if len(bucket) else np.zeros(0, int)
        sizes = np.diff(np.append(starts, len(bucket)))
        two = starts[sizes == 2]
        two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= max_bits]
        found = [(bits[two], bits[two + 1])]
        found += [spanning_links(np.unique(bits[s : s + n]), max_bits) for s, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True)]
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Args:
        docs: Has ``doc_id`` and ``text``; other columns are ignored.
        shingle_words: Words in a shingle.
        max_bits: Documents link when at most so many fingerprint bits differ.

    Returns:
        ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
        the smallest ``doc_id`` that links lead to. One row for each input row,
        repeated ones included. NULL and blank texts have fingerprint zero and
        link like any other. A NULL ``doc_id`` is kept, and names a group only if
        the group has no other.
    """
    prints = written(docs.sparkSession, fingerprints(docs, shingle_words), "simhash")
    distinct = written(docs.sparkSession, prints.groupBy("bits").agg(F.min("doc_id").alias("least_id")), "simhash-distinct")
    roots = component_roots(near_links(distinct, max_bits)).withColumnRenamed("node", "bits")
    grouped = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    names = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = grouped.join(names, "root").select("bits", "component_id")
    return prints.join(groups, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows with the same ``doc_id`` are one document, and one of them stays. Rows
    without ``doc_id`` are compared with each other by their exact text only.
    """
    named = docs.where("doc_id is not null")
    groups = near_duplicates(named, shingle_words, max_bits)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = named.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null").dropDuplicates(["text"]))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most three differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
