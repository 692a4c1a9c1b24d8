"""Words of many texts at once, as numpy arrays.

A batch of texts is joined and handled code point by code point, so the cost
of a word is a few array operations and no Python object. Batches are cut to a
bounded number of characters; a text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BATCH_CHARS = 1 << 20


@lru_cache(maxsize=1)
def letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: whether it is a letter, whether it is a letter or digit, and its lower case."""
    many = 0x110000
    letter = np.fromiter((chr(i).isalpha() for i in range(many)), bool, many)
    word = np.fromiter((chr(i).isalnum() for i in range(many)), bool, many)
    lower = np.arange(many, dtype=np.uint32)
    for i in np.flatnonzero(letter):
        if len(low := chr(i).lower()) == 1:
            lower[i] = ord(low)
    return letter, word, lower


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, each followed by a line break, and where each text starts (one more entry: the end)."""
    joined = "\n".join([*texts, ""])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), np.concatenate([[0], ends]).astype(np.int64)


def batches(texts: Sequence[str | None], most: int = BATCH_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts with at most ``most`` characters, or one longer text alone, and the place of their first. None counts as empty."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if run and size + len(text) > most:
            yield first, run
            first, run, size = i, [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield first, run


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def powers() -> np.ndarray:
    return np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))


@dataclass
class Words:
    """Words of several texts in order: 64-bit hash, start and end (code points in the text), and the text of each."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    terms: np.ndarray
    offset: np.ndarray

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the first ``length`` characters of the words that are longer than that."""
        longer = np.flatnonzero(self.end - self.start > length)
        total = np.zeros(len(longer), np.uint64)
        for i in range(length):
            total += self.terms[self.offset[longer] + i]
        return longer, mixed(total + np.uint64(length))


def words_of(texts: Sequence[str]) -> Words:
    """Lower-cased runs of letters and digits in each text."""
    codes, starts = code_points(texts)
    _, is_word, lower = letters()
    inside = is_word[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    size = end - start
    offset = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(offset, size)
    terms = (lower[codes[inside]].astype(np.uint64) + np.uint64(1)) * powers()[place & 0xFFFF]
    found = mixed(np.add.reduceat(terms, offset)) if len(start) else np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, starts)))
    return Words(found, start - starts[text], end - starts[text], text, terms, offset)


def rolled(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` values, by its first place."""
    many = max(0, len(hashes) - length + 1)
    total = np.zeros(many, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + many]
    return mixed(total)
