"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. The top bits of the hash choose a bin, and each
bin keeps its smallest hash, so one hash function does the work of as many as there
are bins (Li, Owen and Zhang, 2012). A bin that got nothing takes the value of
another bin, tried in a fixed random order until one is full (optimal
densification: Shrivastava, 2017). Only the low 8 bits of each value are stored; the
share of equal bins is then corrected for values that agree by chance (b-bit
MinHash: Li and Koenig, 2010).

Everything is column expressions over one row, so nothing is shuffled.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildrange.llm.columns import words
from wildrange.sources.tables import read_table

BIN_BITS = 7
BINS = 1 << BIN_BITS
VALUE_BITS = 8
SHINGLE_WORDS = 5
TRIES = 8

#: Bin i borrows from bin i XOR m for the first m here whose bin is full.
STEPS = random.Random(1).sample(range(1, BINS), BINS - 1)


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "bins") -> DataFrame:
    """``docs`` with the fingerprint of column ``text``: an array of ``BINS`` values from 0 to 255.

    Shingles have five words; a shorter text is one shingle. NULL, empty and
    wordless texts are alike and share one fingerprint. A column called ``name`` is replaced.
    """
    kept = [c for c in docs.columns if c != name]

    def bin_of(value: Column) -> Column:
        return F.shiftright(value, 64 - BIN_BITS).cast("int") + BINS // 2

    def borrowed(value: Column, i: Column) -> Column:
        tries = [F.get("full", i.bitwiseXOR(F.lit(m))) for m in STEPS[:TRIES]]
        rest = F.filter(F.transform(F.array(*map(F.lit, STEPS)), lambda m: F.get("full", i.bitwiseXOR(m))), lambda v: v.isNotNull())
        # Hashed with the bin, so that two short texts whose one value agrees in its low bits by chance do so in one bin, not in all.
        found = F.xxhash64(F.coalesce(value, *tries, F.get(rest, F.lit(0))), i)
        return found.bitwiseAND(F.lit((1 << VALUE_BITS) - 1)).cast("short")

    def shingle(i: Column) -> Column:
        return F.xxhash64(*[F.get("words", i + j) for j in range(SHINGLE_WORDS)])

    def after_gap(value: Column, i: Column) -> Column:
        before = F.coalesce(bin_of(F.get("least", i - 1)), F.lit(-1))
        return F.concat(F.array_repeat(nothing, bin_of(value) - before - 1), F.array(value))

    nothing = F.lit(None).cast("long")
    split = docs.select(*kept, F.transform(words(F.col(text)), lambda w: F.xxhash64(w)).alias("words"))
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    hashed = split.select(*kept, F.sort_array(F.transform(F.sequence(F.lit(0), last), shingle)).alias("hashes"))
    first = F.filter("hashes", lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("hashes", i - 1))))
    least = hashed.select(*kept, first.alias("least"))
    rest = F.array_repeat(nothing, BINS - 1 - bin_of(F.element_at("least", -1)))
    full = least.select(*kept, F.concat(F.flatten(F.transform("least", after_gap)), rest).alias("full"))
    return full.select(*kept, F.transform("full", borrowed).alias(name))


def packed(bins: Column) -> Column:
    """A fingerprint as text: two hexadecimal digits for each bin."""
    return F.lower(F.array_join(F.transform(bins, lambda v: F.lpad(F.hex(v.cast("int")), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, from 0 to 1, by their fingerprints."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / F.lit(BINS)
    chance = 2.0**-VALUE_BITS
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and packed fingerprint of every document."""
    docs = read_table(spark, folder, "documents")
    return with_fingerprint(docs.select("doc_id", "text")).select("doc_id", packed(F.col("bins")).alias("fingerprint"))
