"""Benchmark items that appear in documents.

Windows of a document are compared with windows of the benchmark items by
SimHash, and the item-sized passage around each close window is then verified
by its exact similarity: shared five-word shingles with their counts, divided by
all of either (weighted Jaccard).

Window lengths are powers of two. An item's windows are the longest for which
every passage that reaches the similarity still holds one unbroken run of that
many of the item's words, so the passage has a window with the very fingerprint
of one of the item's. Edited windows are found up to ``MAX_BITS`` differing bits:
with one block more than bits may differ, some block of two such fingerprints is
equal, and one table for each block lists the item windows by its value.

Items that open alike share windows, and a text with that opening is a candidate
for all of them. One lookup of the text's shingles counts what it has in common
with every item, and only items that can still reach the similarity are aligned.

Items are handled in slices of bounded size, each compared with all documents in
one pass, so what tasks hold does not depend on the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildrange.llm.text import batches, rolled, words_of
from wildrange.sinks import written
from wildrange.sources.tables import read_table

MAX_BITS = 3
SLICE_CHARS = 8_000_000


def window_length(words: int, shingle_words: int, similarity: float) -> int:
    """The largest power of two that is at most the longest unbroken run left in any passage similar enough to an item of ``words`` words.

    A passage may lack a share of ``1 - similarity`` of the item's shingles. An
    edit inside costs a whole shingle length of them, and splits the rest.
    """
    shingles = max(1, words - shingle_words + 1)
    edits = int((1 - similarity) * shingles / shingle_words)
    left = int(np.ceil(similarity * shingles / (edits + 1))) + min(words, shingle_words) - 1
    return min(64, 1 << (max(1, left).bit_length() - 1))


def window_prints(hashes: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every run of ``length`` words (a power of two) by its first word."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    step = 1
    while step < length:
        ones = ones[:-step] + ones[step:]
        step *= 2
    return np.packbits(ones > length // 2, axis=1).view(np.uint64).ravel()


def similarity_of(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two arrays of shingle hashes."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(at[: len(a)], minlength=len(values)), np.bincount(at[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / max(1, np.maximum(x, y).sum()))


class ItemIndex:
    """Item windows by length and by each 16-bit block of their fingerprints."""

    def __init__(self, texts: list[str], shingle_words: int, least: float):
        self.shingle_words, self.least = shingle_words, least
        words = words_of(texts)
        ends = np.searchsorted(words.text, np.arange(len(texts) + 1))
        self.items = [words.hash[lo:hi] for lo, hi in zip(ends, ends[1:], strict=False)]
        groups: dict[int, list[int]] = {}
        for i, item in enumerate(self.items):
            if len(item):
                groups.setdefault(window_length(len(item), shingle_words, least), []).append(i)
        self.tables = {}
        for length, members in groups.items():
            prints = [window_prints(self.items[i], length) for i in members]
            bits = np.concatenate(prints)
            item = np.repeat(members, [len(p) for p in prints])
            place = np.concatenate([np.arange(len(p)) for p in prints])
            blocks = []
            for block in bits.view(np.uint16).reshape(-1, MAX_BITS + 1).T:
                order = np.argsort(block, kind="stable")
                blocks.append((order, np.searchsorted(block[order], np.arange((1 << 16) + 1))))
            self.tables[length] = (bits, item, place, blocks)
        # How often each item has each of its shingles, by shingle.
        own = [rolled(item, shingle_words) for item in self.items]
        self.sizes = np.array([len(s) for s in own], np.int64)
        value, holder = np.concatenate([*own, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(own)), self.sizes)
        order = np.lexsort((holder, value))
        value, holder = value[order], holder[order]
        first = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (holder[1:] != holder[:-1])])) if len(value) else np.zeros(0, np.int64)
        self.held, self.holder, self.times = value[first], holder[first], np.diff(np.append(first, len(value)))

    def possible(self, words: np.ndarray) -> np.ndarray:
        """By item, whether a text of these words has enough of its shingles for any passage to be similar.

        Items shorter than a shingle always may be.
        """
        values, many = np.unique(rolled(words, self.shingle_words), return_counts=True)
        lo, hi = np.searchsorted(self.held, values), np.searchsorted(self.held, values, side="right")
        each = hi - lo
        at = np.repeat(lo - np.cumsum(each) + each, each) + np.arange(each.sum())
        common = np.bincount(self.holder[at], weights=np.minimum(self.times[at], np.repeat(many, each)), minlength=len(self.items))
        return common >= self.least * self.sizes - 1e-9

    def shingles(self, words: np.ndarray) -> np.ndarray:
        return rolled(words, min(self.shingle_words, max(1, len(words))))

    def worth_aligning(self, found: np.ndarray, hashes: np.ndarray, ends: np.ndarray) -> Iterator[list[int]]:
        """The distinct rows ``text, item, first word`` of ``found`` whose item the text may hold."""
        order = np.argsort(found[:, 0], kind="stable")
        found = found[order]
        texts, starts = np.unique(found[:, 0], return_index=True)
        for text, rows in zip(texts.tolist(), np.split(found, starts[1:]), strict=False):
            rows = rows[self.possible(hashes[ends[text] : ends[text + 1]])[rows[:, 1]]]
            yield from np.unique(rows, axis=0).tolist()

    def passages(self, texts: list[str]) -> Iterator[tuple[int, int, float, int, int]]:
        """The best passage for each text and item: places of both, similarity, first and last character."""
        words = words_of(texts)
        ends = np.searchsorted(words.text, np.arange(len(texts) + 1))
        found = [np.zeros((0, 3), np.int64)]
        for length, (bits, item, place, blocks) in self.tables.items():
            prints = window_prints(words.hash, length)
            whole = words.text[: len(prints)] == words.text[length - 1 :]
            for (order, starts), block in zip(blocks, prints.view(np.uint16).reshape(-1, MAX_BITS + 1).T, strict=True):
                many = np.diff(starts)[block] * whole
                at = np.repeat(np.arange(len(prints)), many)
                other = order[starts[block[at]] + np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many)]
                near = np.bitwise_count(prints[at] ^ bits[other]) <= MAX_BITS
                found.append(np.stack([words.text[at], item[other], at - place[other]], axis=1)[near])
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        known = [None] * len(self.items)
        for text, i, first in self.worth_aligning(np.concatenate(found), words.hash, ends):
            lo, hi = max(first, ends[text]), min(first + len(self.items[i]), ends[text + 1])
            if known[i] is None:
                known[i] = self.shingles(self.items[i])
            value = similarity_of(known[i], self.shingles(words.hash[lo:hi])) if min(hi - lo, len(self.items[i])) >= self.shingle_words or hi - lo == len(self.items[i]) else 0.0
            if value >= self.least and value > best.get((text, i), (0.0,))[0]:
                best[text, i] = value, int(words.start[lo]), int(words.end[hi - 1])
        for (text, i), rest in best.items():
            yield text, i, *rest


def item_slices(benchmark: DataFrame, shingle_words: int, similarity: float) -> Iterator[tuple[list, ItemIndex]]:
    """Ids and index of the items, in slices of about ``SLICE_CHARS`` characters."""
    items = benchmark.select("item_id", "text").where("trim(text) <> ''").distinct()
    slices = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE_CHARS) + 1
    for i in range(slices):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i).orderBy("item_id", "text").toPandas()
        yield some["item_id"].tolist(), ItemIndex(some["text"].tolist(), shingle_words, similarity)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Passages of ``docs`` that repeat an item of ``benchmark``.

    Args:
        docs: Has ``doc_id`` and ``text``; other columns are ignored.
        benchmark: Has ``item_id`` and ``text``. Items that are NULL or have no
            word match nothing, and repeated rows count once.
        shingle_words: Words in a shingle. A shorter item is one shingle.
        similarity: Least weighted Jaccard similarity.

    Returns:
        ``doc_id, item_id, similarity, first_char, end_char``: one row for each
        row of ``docs`` and item it holds, with its most similar passage (the
        first of equal ones). Documents without any do not appear.
    """
    kinds = {n: frame.schema[n].dataType.simpleString() for frame, n in ((docs, "doc_id"), (benchmark, "item_id"))}
    columns = ["doc_id", "item_id", "similarity", "first_char", "end_char"]
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, similarity double, first_char long, end_char long"

    def compare(names: list, index: ItemIndex) -> DataFrame:
        def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in parts:
                ids = rows["doc_id"].tolist()
                for first, texts in batches(rows["text"].tolist()):
                    out = [(ids[first + text], names[i], *rest) for text, i, *rest in index.passages(texts)]
                    yield pd.DataFrame(out, columns=columns, dtype=None if out else object)

        return docs.select("doc_id", "text").mapInPandas(search, schema)

    return reduce(DataFrame.unionAll, (compare(*some) for some in item_slices(benchmark, shingle_words, similarity)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark`` (see :func:`benchmark_passages`), with all their columns."""

    def drop(rows: DataFrame, index: ItemIndex) -> DataFrame:
        def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                clean = np.ones(len(part), bool)
                for first, texts in batches(part["text"].tolist()):
                    clean[[first + text for text, *_ in index.passages(texts)]] = False
                yield part[clean]

        return rows.mapInPandas(search, rows.schema)

    spark, left = docs.sparkSession, None
    for _, index in item_slices(benchmark, shingle_words, similarity):
        # Written between slices, so that no task holds more than one of them.
        left = drop(docs if left is None else written(spark, left, "benchmark-slices"), index)
    return left


def document_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: five-word shingles, similarity of 0.8 or more."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
