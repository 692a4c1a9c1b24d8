"""Phrases whose words stand together more often than chance would have it.

Counting every phrase exactly would need a counter for each of the many that
occur once or twice. So phrases are dealt out by hash, and each hash partition
keeps a Misra-Gries summary: when it has more counters than its capacity, all
counters are lowered together until enough of them are gone. Summaries of blocks
of text merge into those of the partition. With a capacity above the partition's
number of occurrences divided by the least frequency asked for, no phrase of that
frequency can lose its counter (Agarwal et al., "Mergeable summaries", 2012).

Every block of text then learns which of its own phrases survived, and a second
pass over the texts counts these exactly, by their words and not by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wildrange.llm.text import mixed, powers
from wildrange.sinks import written
from wildrange.sources.tables import read_table

BLOCK_BYTES = 1 << 21
SLICE_BYTES = 1 << 19
BATCH_ROWS = 500
# Occurrences in one hash partition, and how many counters it has for each that its guarantee needs.
PARTITION_MASS = 1 << 21
SPARE = 4
BREAK, SPACE = 10, 32


def plain_bytes() -> bytes:
    """For each byte what it is read as: A-Z in lower case, a tab as a space, and all that ends a piece of text as a line break."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    table[9] = SPACE
    for mark in b".,;:!?\n\x0b\x0c\r":
        table[mark] = BREAK
    return bytes(table)


PLAIN = plain_bytes()


def word_edges(data: np.ndarray) -> np.ndarray:
    """Where words start and end in plain bytes, in turn."""
    return np.flatnonzero(np.diff((data != BREAK) & (data != SPACE), prepend=False, append=False))


def text_blocks(docs: DataFrame) -> DataFrame:
    """Texts of one language joined to blocks: ``block, lang, words, body``, with pieces on lines and words between spaces."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}
        made = TaskContext.get().partitionId() << 32

        def row(lang: str) -> pa.RecordBatch:
            nonlocal made
            made, size[lang], body = made + 1, 0, b"\n".join(held.pop(lang))
            words = len(word_edges(np.frombuffer(body, np.uint8))) // 2
            return pa.record_batch([pa.array([made]), pa.array([lang]), pa.array([words]), pa.array([body])], names=["block", "lang", "words", "body"])

        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                for lang, text in zip(*(c.to_pylist() for c in whole.slice(first, BATCH_ROWS).columns), strict=True):
                    held.setdefault(lang, []).append(text.encode().translate(PLAIN))
                    size[lang] = size.get(lang, 0) + len(text)
                    if size[lang] > BLOCK_BYTES:
                        yield row(lang)
        for lang in [*held]:
            yield row(lang)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text")).where("text is not null and text != ''").mapInArrow(join, "block long, lang string, words long, body binary")


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of words by their bytes, worked out for some of them at a time."""
    size = end - start
    run = np.cumsum(size) // SLICE_BYTES
    out = [np.zeros(0, np.uint64)]
    for at in np.split(np.arange(len(start)), np.flatnonzero(np.diff(run)) + 1) if len(start) else ():
        first = np.cumsum(size[at]) - size[at]
        place = np.arange(int(size[at].sum())) - np.repeat(first, size[at])
        letters = data[place + np.repeat(start[at], size[at])].astype(np.uint64) + np.uint64(1)
        out.append(mixed(np.add.reduceat(letters * powers()[place & 0xFFFF], first)))
    return np.concatenate(out)


class Phrases:
    """Phrases of up to ``most`` words of a block: their hashes, their first words and how many they have."""

    def __init__(self, lang: str, body: bytes, most: int):
        data = np.frombuffer(body, np.uint8)
        edges = word_edges(data).astype(np.int32)
        self.start, self.end = edges[::2], edges[1::2]
        line = np.searchsorted(np.flatnonzero(data == BREAK), self.start).astype(np.int32)
        word = word_hashes(data, self.start, self.end)
        salt, parts = np.uint64(crc32(lang.encode())), []
        total = np.full(len(word), salt)
        for n in range(1, most + 1):
            many = max(0, len(word) - n + 1)
            total = mixed(total[:many] * np.uint64(0x9E3779B97F4A7C15) + word[len(word) - many :])
            at = np.flatnonzero(line[:many] == line[len(line) - many :])
            parts.append((total[at], at.astype(np.int32), np.full(len(at), n, np.int8)))
        self.hash, self.word, self.size = (np.concatenate(p) for p in zip(*parts, strict=True))

    def keys(self, parts: int) -> np.ndarray:
        """Hash partition and, below it, 32 more bits of each hash. Phrases that share a key only make each other look more frequent."""
        return ((self.hash >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)) << np.uint64(32) | (self.hash & np.uint64(0xFFFFFFFF))


def block_summaries(blocks: DataFrame, most: int, parts: int) -> DataFrame:
    """Distinct phrases of every block with their counts, dealt into ``parts`` hash partitions: ``part, block, hashes, counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for block, lang, body in zip(*(rows[c] for c in ("block", "lang", "body")), strict=True):
                keys, counts = np.unique(Phrases(lang.as_py(), body.as_py(), most).keys(parts), return_counts=True)
                part, first = np.unique(keys >> np.uint64(32), return_index=True)
                values = [np.split(v.astype(np.uint32), first[1:]) for v in (keys & np.uint64(0xFFFFFFFF), counts)]
                if len(part):
                    arrays = [pa.array(part.astype(np.int64)), pa.array([block.as_py()] * len(part)), *(pa.array([v.tobytes() for v in some], pa.binary()) for some in values)]
                    yield pa.record_batch(arrays, names=["part", "block", "hashes", "counts"])

    return blocks.mapInArrow(count, "part long, block long, hashes binary, counts binary")


class Summary:
    """A Misra-Gries summary: counters by hash, and the most that any of them can be too low."""

    def __init__(self, capacity: int):
        self.capacity, self.missing = capacity, 0
        self.hashes, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Add counters; then lower all by the first that is over the capacity, counted from the largest."""
        self.hashes, own = np.unique(np.concatenate([self.hashes, hashes]), return_inverse=True)
        self.counts = np.bincount(own, np.concatenate([self.counts, counts]), len(self.hashes)).astype(np.int64)
        if len(self.counts) > self.capacity:
            low = np.partition(self.counts, len(self.counts) - self.capacity - 1)[len(self.counts) - self.capacity - 1]
            keep = self.counts > low
            self.hashes, self.counts, self.missing = self.hashes[keep], self.counts[keep] - low, self.missing + int(low)

    def frequent(self, least: int) -> np.ndarray:
        """Sorted hashes of everything that can have occurred ``least`` times."""
        return self.hashes[self.counts + self.missing >= least]


def surviving(summaries: DataFrame, least: int, parts: int) -> DataFrame:
    """``block, hashes``: the phrases of each block that can occur ``least`` times in all blocks. All of a partition meet in one task, in bounded number."""

    def survive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []

        def kept() -> Iterator[pa.RecordBatch]:
            summary = Summary(SPARE * (sum(int(c.sum()) for _, _, c in held) // least + 1))
            waiting, size = [], 0
            for i, (_, hashes, counts) in enumerate(held):
                waiting.append((hashes, counts))
                size += len(hashes)
                if size > summary.capacity or i == len(held) - 1:
                    summary.merge(*(np.concatenate(v) for v in zip(*waiting, strict=True)))
                    waiting, size = [], 0
            found = summary.frequent(least)
            for block, hashes, _ in held:
                some = hashes[np.isin(hashes, found)]
                if len(some):
                    keys = some.astype(np.uint64) | np.uint64(part << 32)
                    yield pa.record_batch([pa.array([block]), pa.array([keys.tobytes()])], names=["block", "hashes"])

        for rows in batches:
            for one, block, hashes, counts in zip(*(rows[c] for c in ("part", "block", "hashes", "counts")), strict=True):
                if one.as_py() != part:
                    yield from kept()
                    part, held = one.as_py(), []
                held.append((block.as_py(), np.frombuffer(hashes.as_py(), np.uint32), np.frombuffer(counts.as_py(), np.uint32)))
        yield from kept()

    return summaries.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(survive, "block long, hashes binary")


def exact_counts(blocks: DataFrame, survivors: DataFrame, most: int, least: int, parts: int) -> DataFrame:
    """``lang, phrase, words, count`` of all phrases of up to ``most`` words that occur ``least`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for lang, body, hashes in zip(*(rows[c] for c in ("lang", "body", "known")), strict=True):
                lang, body = lang.as_py(), body.as_py()
                known = np.frombuffer(b"".join(hashes.as_py()), np.uint64)
                found = Phrases(lang, body, most)
                at = np.flatnonzero(np.isin(found.keys(parts), known))
                _, first, counts = np.unique(found.hash[at], return_index=True, return_counts=True)
                word, size = found.word[at[first]], found.size[at[first]]
                spans = zip(found.start[word].tolist(), found.end[word + size - 1].tolist(), strict=True)
                # Several spaces between two words are one.
                phrases = [b" ".join(part.split()) if b"  " in (part := body[lo:hi]) else part for lo, hi in spans]
                yield pa.record_batch([pa.array([lang] * len(first)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(size.astype(np.int32)), pa.array(counts)], names=["lang", "phrase", "words", "count"])

    known = survivors.groupBy("block").agg(F.collect_list("hashes").alias("known"))
    counted = blocks.join(known, "block").select("lang", "body", "known").mapInArrow(count, "lang string, phrase string, words int, count long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def part_of(phrase: Column, first: int, last: int | None = None) -> Column:
    """Words ``first`` to ``last`` of a phrase, counted from 1."""
    words = F.split(phrase, " ")
    return F.array_join(F.slice(words, first, (F.size(words) if last is None else F.lit(last)) - first + 1), " ")


def collocations(docs: DataFrame, least: int = 10, most_words: int = 3, top: int = 2000, inside: int = 50) -> DataFrame:
    """The phrases of each language that hold together best.

    A phrase is cut in two at each place between its words; a cut scores
    ``1000000 * a * a / (l * r)``, rounded down, for a phrase that occurs a times and parts that
    occur l and r times, and the lowest-scoring cut counts (of equal ones the first).

    Args:
        docs: Has ``text`` and ``lang``; other columns are ignored. A NULL ``lang``
            is ``und``. Empty and NULL texts have no words; every row counts, repeated ones too.
        least: Occurrences that a phrase needs.
        most_words: Longest phrase, of two words or more.
        top: Phrases returned for each language, by score and then by frequency and text.
        inside: A phrase is left out if a longer one around it has this percentage of its occurrences.

    Returns:
        ``lang, rank, phrase, a, l, r, n, score``, with n the words of the language.
    """
    spark = docs.sparkSession
    blocks = written(spark, text_blocks(docs), "phrases-blocks", large_rows=True)
    totals = blocks.groupBy("lang").agg(F.sum("words").alias("n"))
    words = totals.agg(F.sum("n")).first()[0] or 0
    parts = words * most_words // PARTITION_MASS + 1
    survivors = surviving(block_summaries(blocks, most_words, parts), least, parts)
    counts = written(spark, exact_counts(blocks, survivors, most_words, least, parts), "phrases-counts")
    return scored(counts, totals, most_words, top, inside)


def scored(counts: DataFrame, totals: DataFrame, most_words: int, top: int, inside: int) -> DataFrame:
    """Score phrases by their exact ``counts`` and rank them; the arithmetic has 38 digits."""
    phrases = counts.where("words >= 2").withColumnRenamed("count", "a")
    cuts = [F.struct(F.lit(k).alias("k"), part_of(F.col("phrase"), 1, k).alias("head"), part_of(F.col("phrase"), k + 1).alias("tail")) for k in range(1, most_words)]
    cut = phrases.select("lang", "phrase", "words", "a", F.inline(F.array(*cuts))).where("k < words")
    for part, name in (("head", "l"), ("tail", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    score = F.expr("(1000000 * cast(a as decimal(16)) * cast(a as decimal(16))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    lowest = cut.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = [(first, first + n - 1, words) for words in range(3, most_words + 1) for n in range(2, words) for first in range(1, words - n + 2)]
    held = F.array(*[F.when(F.col("words") == words, part_of(F.col("phrase"), first, last)) for first, last, words in spans]) if spans else F.array().cast("array<string>")
    around = phrases.select("lang", F.explode(held).alias("phrase"), "a").where("phrase is not null").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language in ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
