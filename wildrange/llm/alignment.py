"""Where the tokens of two tokenizers meet.

Both tokenizers cut the same bytes, so a token is known by where it ends. The
shorter list of ends is looked up in the longer by galloping: steps that double
from a guessed place, then a binary search between the last two. Ends that both
lists have cut a text into groups, and the ranks found for two neighbouring ends
say which tokens of the other tokenizer a token overlaps.

Documents are handled in blocks of bounded size. A block keeps its distinct
token pairs once and refers to them by number, so that counts over the corpus
travel as one row for each pair and block, not for each overlap.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wildrange.llm.text import batches
from wildrange.sinks import written
from wildrange.sources.tables import read_table

# How byte-level vocabularies cut texts before merging bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_CHARS = 1 << 18
BATCH_ROWS = 200
BLOCK_LINKS = 1 << 20


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Token ids of a text by a byte-level vocabulary (A) and by a model of pieces (B)."""

    def __init__(self, byte_level: str, pieces: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(byte_level, encoding="utf-8") as file:
            described = json.load(file)
        letters, special = byte_letters(), {t["content"] for t in described["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.model = SentencePieceProcessor(model_file=pieces)
        self.bytes = [self.piece(i) for i in range(self.model.get_piece_size())]
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(b) for b in self.bytes], np.int64)
        for token, i in ranks.items():
            self.sizes[0][i] = len(token)

    def piece(self, i: int) -> bytes:
        text = self.model.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if self.model.is_byte(i) else text.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a space and ``text``; None if the text is empty or the pieces don't spell it."""
        second = self.model.encode(text)
        if not text or b"".join(map(self.bytes.__getitem__, second)) != f" {text}".encode():
            return None
        return np.array(self.first(f" {text}"), np.int32), np.array(second, np.int32)


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


def gallop(wanted: np.ndarray, ends: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For each of ``wanted`` the first place in the rising ``ends`` that isn't smaller, all searched at once.

    Each search starts at its ``guess`` and doubles its step until it has passed
    the place, forwards or backwards; a binary search then closes the gap. A guess
    that is off by d costs about 2 log2(d) steps. The last end is at least every wanted one.
    """
    last = len(ends) - 1
    low, high = guess - 1, guess.copy()
    step, open_ = 1, np.flatnonzero(ends[high] < wanted)
    while len(open_):
        low[open_] = high[open_]
        high[open_] = np.minimum(high[open_] + step, last)
        open_, step = open_[ends[high[open_]] < wanted[open_]], step * 2
    step, open_ = 1, np.flatnonzero((low >= 0) & (ends[np.maximum(low, 0)] >= wanted))
    while len(open_):
        high[open_] = low[open_]
        low[open_] = np.maximum(low[open_] - step, -1)
        open_, step = open_[(low[open_] >= 0) & (ends[low[open_]] >= wanted[open_])], step * 2
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = ends[middle] < wanted[open_]
        low[open_[below]], high[open_[~below]] = middle[below], middle[~below]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


def overlaps(short: np.ndarray, long: np.ndarray, at: np.ndarray, other: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Search the short lists of several texts in their long ones.

    Args:
        short, long: Ends of all tokens of a batch of texts, rising over the batch.
        at: Places in ``short`` of the tokens to search, whole texts only.
        other: Where the text of each of them starts in ``long``.
        many: Tokens of its text in ``long`` for each of its tokens in ``short``.

    Returns:
        First and last overlapping place in ``long`` for each, whether both end
        together, and whether it is its text's first.
    """
    opens = np.diff(other, prepend=-1) > 0
    starts = np.flatnonzero(opens)
    rank = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
    last = gallop(short[at], long, np.minimum(other + (rank * many).astype(np.int64), len(long) - 1))
    together = long[last] == short[at]
    first = np.where(opens, other, np.roll(last + together, 1))
    return first, last, together, opens


def spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each range from ``first`` to ``last`` written out, and the range that each value belongs to."""
    size = last - first + 1
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) - np.repeat(np.cumsum(size) - size - first, size), owner


@lru_cache(maxsize=1)
def numbers(most: int) -> dict[str, np.ndarray]:
    """Decimal numbers with each mark behind them."""
    return {mark: np.array([f"{i}{mark}" for i in range(most)], object) for mark in ",|;"}


def aligned(pair: TokenizerPair, tokens: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Align texts given by their ids.

    Returns:
        Ids of A and of B for every overlap, by text; where each text's overlaps
        end; how many groups each text has; and its groups written as
        ``a1,a2|b1;a3|b2,b3``.
    """
    ids = [np.concatenate([t[k] for t in tokens]) for k in (0, 1)]
    many = [np.array([len(t[k]) for t in tokens]) for k in (0, 1)]
    begin = [np.cumsum(n) - n for n in many]
    ends = [np.cumsum(pair.sizes[k][ids[k]]) for k in (0, 1)]
    closes = [np.zeros(len(i), bool) for i in ids]
    places: list[list[np.ndarray]] = [[], []]
    for k in (0, 1):  # the texts whose shorter list is A's, then those whose shorter list is B's
        mine = many[0] <= many[1] if k == 0 else many[1] < many[0]
        if not mine.any():
            continue
        at = np.flatnonzero(np.repeat(mine, many[k]))
        size = many[k][mine]
        first, last, together, _ = overlaps(ends[k], ends[1 - k], at, np.repeat(begin[1 - k][mine], size), np.repeat(many[1 - k][mine] / size, size))
        closes[k][at[together]] = closes[1 - k][last[together]] = True
        far, owner = spread(first, last)
        places[k].append(at[owner])
        places[1 - k].append(far)
    a, b = (np.concatenate(p) for p in places)
    text = np.repeat(np.arange(len(tokens)), many[0])[a]
    order = np.argsort(text, kind="stable")

    # In the written form, a group's tokens of A come before those of B.
    group = [np.cumsum(c) - c for c in closes]
    until = [np.concatenate([[0], np.flatnonzero(c) + 1]) for c in closes]
    written_ids = np.empty(len(ids[0]) + len(ids[1]), object)
    mark = numbers(max(map(len, pair.sizes)))
    for k, close in ((0, "|"), (1, ";")):
        where = np.arange(len(ids[k])) + until[1 - k][group[k] + k]
        written_ids[where] = np.where(closes[k], mark[close][ids[k]], mark[","][ids[k]])
    stop = np.cumsum(many[0] + many[1]).tolist()
    forms = ["".join(written_ids[lo:hi].tolist())[:-1] for lo, hi in zip([0, *stop], stop, strict=False)]
    groups = np.add.reduceat(closes[0], begin[0], dtype=np.int64)
    return ids[0][a[order]], ids[1][b[order]], np.cumsum(np.bincount(text, minlength=len(tokens))), groups, forms


class Block:
    """Aligned documents with their distinct token pairs, most frequent first."""

    SCHEMA = "block long, doc_id {id}, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, links binary, pairs array<long>, counts array<long>"

    def __init__(self) -> None:
        self.docs: list[tuple] = []
        self.links: list[np.ndarray] = []
        self.size = 0

    def add(self, pair: TokenizerPair, docs: list, texts: list[str]) -> None:
        """Tokenise and align the texts of ``docs`` (their ids)."""
        tokens = [*map(pair.encode, texts)]
        full = [ids for ids in tokens if ids]
        a, b, stop, groups, forms = aligned(pair, full) if full else (np.zeros(0, np.int64),) * 4 + ([],)
        self.links.append(a.astype(np.int64) << 32 | b)
        self.size += len(a)
        rest = zip(np.diff(stop, prepend=0).tolist(), groups.tolist(), (hashlib.sha256(f.encode()).hexdigest() for f in forms), strict=True)
        for doc, ids in zip(docs, tokens, strict=True):
            links, many, digest = next(rest) if ids else (0, 0, "")
            self.docs.append((doc, len(ids[0]) if ids else 0, len(ids[1]) if ids else 0, many, links, digest))

    def row(self, block: int) -> list:
        number, pairs = pd.factorize(np.concatenate(self.links))
        counts = np.bincount(number, minlength=len(pairs))
        order = np.argsort(-counts, kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order))
        # Byte by byte: the higher bytes are mostly zero and take little room when compressed.
        planes = place[number].view(np.uint8).reshape(-1, 4).T.tobytes()
        return [block, *map(list, zip(*self.docs, strict=True)), planes, pairs[order], counts[order]]


def aligned_blocks(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Tokenise and align ``docs`` in blocks of bounded size, one row each; a longer document is a block of its own."""

    def align(rows_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block, made = tokenizer_pair(byte_level, pieces), Block(), TaskContext.get().partitionId() << 32
        kinds = [pa.int64(), pa.list_(id_type), *[pa.list_(pa.int64())] * 4, pa.list_(pa.string()), pa.binary(), *[pa.list_(pa.int64())] * 2]

        def row() -> pa.RecordBatch:
            return pa.record_batch([pa.array([v], kind) for v, kind in zip(block.row(made), kinds, strict=True)], names=names)

        for whole in rows_in:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                rows = whole.slice(start, BATCH_ROWS)
                ids = rows["doc_id"].to_pylist()
                for first, texts in batches(rows["text"].to_pylist(), BATCH_CHARS):
                    block.add(pair, ids[first : first + len(texts)], texts)
                    if block.size > BLOCK_LINKS:
                        yield row()
                        block, made = Block(), made + 1
        if block.docs:
            yield row()

    schema = Block.SCHEMA.format(id=f"array<{docs.schema['doc_id'].dataType.simpleString()}>")
    names = [part.split()[0] for part in schema.split(", ")]
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def token_alignment(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of every document by two tokenizers and count which ids meet over all documents.

    Args:
        docs: Has ``doc_id`` and ``text``; other columns are ignored. Every row is
            a document of its own, repeated ones too.
        byte_level: Path of a byte-level vocabulary (A), as ``tokenizers`` writes it.
        pieces: Path of a ``sentencepiece`` model (B). Executors need both files.

    Returns:
        For each row ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``, the
        parts between ends that both have; ``n_links``, the pairs of tokens that
        overlap; ``n_best``, the links whose pair of ids is the most frequent one of
        its id of B; ``count_sum``, the frequencies of its links' pairs together; and
        ``groups_sha256``, a digest of its groups. NULL and empty texts, and texts that
        the pieces can't spell, have no tokens: zeros and an empty digest.
    """
    spark = docs.sparkSession
    blocks = written(spark, aligned_blocks(docs, byte_level, pieces), "alignment", large_rows=True)
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "one")).select("block", "at", F.col("one.pairs").alias("pair"), F.col("one.counts").alias("count"))
    totals = pairs.groupBy("pair").agg(F.sum("count").alias("total"))
    totals = written(spark, totals, "alignment-totals").withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    best = totals.groupBy("b").agg(F.max("total").alias("highest"))
    judged = totals.join(best, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    known = pairs.select("block", "at", "pair").join(judged, "pair").groupBy("block").agg(F.collect_list(F.struct("at", "total", "best")).alias("known"))
    counted = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def sums(rows_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_in:
            for i in range(rows.num_rows):
                one = {c: rows[c][i].values for c in counted}
                planes, links = np.frombuffer(rows["links"][i].as_py(), np.uint8), one["n_links"].to_numpy()
                number = np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()
                total, best = np.zeros((2, int(number.max()) + 1 if len(number) else 0), np.int64)
                if (known := rows["known"][i].values) is not None:
                    at = known.field("at").to_numpy()
                    total[at], best[at] = known.field("total").to_numpy(), known.field("best").to_numpy(zero_copy_only=False)
                stop = np.cumsum(links)
                for name, value in (("n_best", best), ("count_sum", total)):
                    upto = np.concatenate([[0], np.cumsum(value[number])])
                    one[name] = pa.array(upto[stop] - upto[stop - links])
                yield pa.record_batch([one[c] for c in order], names=order)

    order = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    schema = ", ".join(f"{c} {docs.schema['doc_id'].dataType.simpleString() if c == 'doc_id' else 'string' if c == 'groups_sha256' else 'long'}" for c in order)
    return blocks.select("block", *counted, "links").join(known, "block", "left").drop("block").mapInArrow(sums, schema)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of every document, by the byte-level and the piece tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment(read_table(spark, folder, "documents"), *files)
