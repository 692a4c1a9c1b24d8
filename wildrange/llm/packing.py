"""Packing tokenised documents into training sequences of fixed length.

Documents are cut into pieces of at most one sequence. How pieces fit together
depends on their lengths only, so the packing is worked out on the histogram of
lengths: from the longest length down, pieces go into the emptiest sequences
that have room, for all sequences with the same content at once (shortest-pack-
first histogram packing: Krell et al., "Efficient sequence packing without
cross-contamination", 2021). The histogram has one row for each length, however
many documents there are, and is the only thing the driver sees.

The resulting patterns say which ranks of each length go to which sequence.
Pieces are ranked while they are cut, within their task; the tasks' counts of each
length then turn that into a rank among all pieces, without sorting them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wildrange.sinks import written
from wildrange.sources.tables import read_table

END_ID = 1
# A word whose pieces are known costs little to look up again, so more pieces than words are kept.
KEPT_WORDS = 100_000
KEPT_PIECES = 300_000
BATCH_BYTES = 1 << 22


class Known(dict):
    """Values by key, worked out by ``make`` when first asked for."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key: str | int) -> str | bytes:
        value = self[key] = self.make(key)
        return value


class WordTokenizer:
    """Token ids of texts, as little-endian 32-bit bytes, with each distinct word tokenised once.

    A token never reaches across a space, so the ids of a text are those of its
    words in turn. A special token written out in a text is that token.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        found = Tokenizer.from_file(path)
        self.normal, self.cut, self.model = found.normalizer.normalize_str, found.pre_tokenizer.pre_tokenize_str, found.model.tokenize
        self.words, self.pieces, self.letters = Known(self.word), Known(self.piece), Known(self.letter)
        self.special = {t.content: pack("<I", i) for i, t in found.get_added_tokens_decoder().items()}
        self.special_parts = re.compile(f"({'|'.join(map(re.escape, self.special))})" if self.special else r"(?!)")

    def word(self, text: str) -> bytes:
        """Ids of text without a space. Letters, also before punctuation, are looked up without cutting."""
        letters = text.rstrip(punctuation)
        if letters.isalpha() and (letters.isascii() or is_normalized("NFC", letters)):
            plain = letters.lower() if letters.isascii() else letters.translate(self.letters)
            if " " not in plain:
                return self.pieces[plain] + (self.pieces[text[len(letters) :]] if len(letters) < len(text) else b"")
        return b"".join([self.pieces[p] for p, _ in self.cut(self.normal(text))])

    def letter(self, code: int) -> str:
        """A letter as the model reads it inside a word, or a space if the word would be cut at it."""
        found = self.cut("a" + self.normal(chr(code)))
        return found[0][0][1:] if len(found) == 1 else " "

    def piece(self, text: str) -> bytes:
        ids = [t.id for t in self.model(text)]
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        if len(self.pieces) > KEPT_PIECES:
            self.pieces.clear()
        if self.special_parts.search(text):
            return b"".join([self.special.get(part) or self.plain(part) for part in self.special_parts.split(text)])
        return self.plain(text)

    def plain(self, text: str) -> bytes:
        """Ids of text without special tokens."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Tokenise ``docs`` and cut them into pieces of at most ``length`` ids.

    Args:
        docs: Has ``doc_id`` and ``text``; other columns are ignored. A NULL text
            is an empty one. Every row is a document of its own, repeated ones too.
        tokenizer: Path of a ``tokenizers`` file that exists on every executor.
        length: Ids in a sequence.

    Returns:
        ``doc_id, start, length, doc_tokens, ids`` (32-bit little-endian), and
        ``task`` and ``nth``: the piece's rank among those of its length in its
        task. An id that ends the document follows its text, so empty ones have one piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = word_tokenizer(tokenizer).encode, TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        end = np.array([END_ID], "<u4").tobytes()
        for rows in batches:
            fields = [("doc_id", rows["doc_id"].type), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64())]
            schema = pa.schema([*fields, ("ids", pa.binary()), ("task", pa.int32()), ("nth", pa.int64())])
            out, held = [], 0
            for doc, text in zip(rows["doc_id"], rows["text"], strict=True):
                ids = encode(text.as_py() or "") + end
                many = len(ids) // 4
                for start in range(0, many, length):
                    size = min(length, many - start)
                    out.append((doc.as_py(), start, size, many, ids[start * 4 : (start + size) * 4], task, int(seen[size])))
                    seen[size] += 1
                held += len(ids)
                if held > BATCH_BYTES:
                    yield pa.record_batch([*zip(*out, strict=True)], schema=schema)
                    out, held = [], 0
            if out:
                yield pa.record_batch([*zip(*out, strict=True)], schema=schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary, task int, nth long")


def patterns(counts: dict[int, int], length: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences hold which piece lengths, for ``counts`` pieces of each length."""
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        added: list[tuple[int, int, tuple[int, ...]]] = []
        while left:
            room = max((r for r, packs in by_room.items() if r >= size and packs), default=None)
            if room is None:
                fits = length // size if size < length else 1
                full, rest = divmod(left, fits)
                added += [(many, length - size * fit, (size,) * fit) for many, fit in ((full, fits), (min(1, rest), rest)) if many]
                break
            many, held = by_room[room].pop()
            if many > left:
                by_room[room].append((many - left, held))
                many = left
            left -= many
            by_room.setdefault(room - size, []).append((many, (*held, size)))
        for many, room, held in added:
            by_room.setdefault(room, []).append((many, held))
    return [pack for room in sorted(by_room) for pack in by_room[room]]


def packed(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` is a written table with ``length``, ``task`` and ``nth`` as
    :func:`token_pieces` makes them; its other columns stay. Each sequence
    is filled from zero without gaps and never over ``length``.
    """
    counts = pieces.groupBy("length", "task").count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Written, so that the join deals pieces by length and task and not by length, of which one holds most of the ids.
    earlier = written(pieces.sparkSession, counts.select("length", "task", before.alias("earlier")), "packing-ranks")
    total = {r["length"]: r["many"] for r in counts.groupBy("length").agg(F.sum("count").alias("many")).collect()}

    slots, used, sequence = [], dict.fromkeys(total, 0), 0
    for many, held in patterns(total, length):
        offset = 0
        for size in held:
            slots.append((size, used[size], sequence, offset))
            used[size] += many
            offset += size
        sequence += many
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    starts = {size: slice(*np.searchsorted(table[:, 0], [size, size + 1])) for size in total}

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(size), 2), np.int64)
        for value, at in rank.groupby(size.to_numpy()).indices.items():
            own, ranks = table[starts[value]], rank.to_numpy()[at]
            slot = np.searchsorted(own[:, 1], ranks, side="right") - 1
            out[at] = np.column_stack([own[slot, 2] + ranks - own[slot, 1], own[slot, 3]])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    # The table of ranks grows with the number of tasks, so it is never broadcast.
    ranked = pieces.join(earlier.hint("merge"), ["length", "task"])
    return ranked.withColumn("place", place("length", F.col("earlier") + F.col("nth"))).select(*(c for c in pieces.columns if c not in ("task", "nth")), "place.*")


def pack_table(docs: DataFrame, tokenizer: str, length: int = 2048, content: Column | None = None) -> DataFrame:
    """Tokenise, cut and pack ``docs``; ``content`` says what to keep of the ids of a piece (by default all)."""
    content = F.col("ids") if content is None else content
    pieces = token_pieces(docs, tokenizer, length).withColumn("content", content).drop("ids")
    return packed(written(docs.sparkSession, pieces, "packing"), length)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens, with the CRC-32 of its ids."""
    docs = read_table(spark, folder, "documents")
    return pack_table(docs, tokenizer_path(), content=F.crc32("ids")).withColumnRenamed("content", "ids_crc32")
