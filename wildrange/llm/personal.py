"""Personal data in texts: e-mail and IP addresses, card and phone numbers, disguised ones included.

Every text is read twice. The plain patterns read it as it stands. Then small
transducers undo common disguises: letters of other scripts and of full width,
invisible characters, spelled-out digits, and words or brackets that stand for
"@" and ".". Each rewriting keeps where every character came from, so an
identifier found in the rewritten text is reported by its place in the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildrange.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
FOUND = "array<struct<start:bigint,end:bigint,kind:string,plain:boolean>>"
BATCH_ROWS = 500

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HALF_IP = re.compile(r"\.[0-9]++\.[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones, and the Latin ones.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТУХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧοι‐‑‒–—−",
    "ABEKMHOPCTYXaeopcyxijsdABEZHIKMNOPTYXoi------",
)
INVISIBLE = "­​‌‍⁠﻿"
# Digits in English, German, French and Spanish, from zero to nine.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {word: str(i) for line in DIGIT_WORDS for i, word in enumerate(line.split())}
# Common endings of domains; an address in plain words counts only with one of them.
ENDINGS = "com org net edu gov info biz io co ca uk us de fr es eu ch at"

_DIGIT = "(?:" + "|".join(sorted(DIGITS, key=len, reverse=True)) + ")"
# The patterns below read lower-cased text. The first of each pair starts with a fixed character, so it skips most texts quickly.
DIGIT_PAIR = re.compile(rf"[ -](?=[{''.join(sorted({w[0] for w in DIGITS}))}]){_DIGIT}[ -]+{_DIGIT}")
DIGIT_RUN = re.compile(rf"\b{_DIGIT}(?:[ -]+{_DIGIT}){{2,}}\b")
DIGIT_PART = re.compile(rf"({_DIGIT})|[ -]+")
BRACKETED = re.compile(r"[\[({<]\s*+(?:(at|@|arroba)|dot|\.|punkt|punto|point)\s*+[\])}>]")
BETWEEN_DIGITS = re.compile(r" (?:dot|punkt|punto|point) (?=[0-9])")
PLUS = re.compile(r"plus (?=[0-9])")
SPOKEN_AT = re.compile(rf" at (?=([a-z0-9-]+(?: dot [a-z0-9-]+)*? dot (?:{ENDINGS.replace(' ', '|')})\b))")
SPOKEN_NAME = re.compile(r"(?:[a-z0-9_%+-]+ dot )+[a-z0-9_%+-]+\Z")
SPOKEN_DOT = re.compile(r" dot ")
# The part of an address before "@" has at most 64 characters; spelled dots take a few more.
LONGEST_NAME = 128


def luhn(digits: str) -> bool:
    """Whether a number's last digit is right by the Luhn formula."""
    return sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Each is read outwards from its "@", so long runs of letters cost nothing extra."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def identifiers(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, rank of the kind and end of everything the plain patterns match in ``text``; matches of one kind don't overlap."""
    for start, end in emails(text):
        yield start, 0, end
    for m in IP.finditer(text) if HALF_IP.search(text) else ():
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.groups()):
            yield m.start(), 1, m.end()
    for m in CARD.finditer(text):
        if len(d := digits_of(m[0])) <= 19 and luhn(d):
            yield m.start(), 2, m.end()
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            yield m.start(), 3, m.end()


@dataclass
class Rewritten:
    """A text and, for each of its characters, where the source characters behind it start and end."""

    text: str
    start: np.ndarray
    end: np.ndarray

    def replaced(self, changes: list[tuple[int, int, str]]) -> Rewritten:
        """With new text for each ``(start, end, text)``, given in order; new characters stand for the whole span they replace."""
        texts, starts, ends, done = [], [], [], 0
        for lo, hi, new in changes:
            texts += [self.text[done:lo], new]
            starts += [self.start[done:lo], np.full(len(new), self.start[lo])]
            ends += [self.end[done:lo], np.full(len(new), self.end[hi - 1])]
            done = hi
        return Rewritten("".join([*texts, self.text[done:]]), np.concatenate([*starts, self.start[done:]]), np.concatenate([*ends, self.end[done:]]))


@lru_cache(maxsize=1 << 16)
def plain_letter(letter: str) -> str:
    """The ASCII character a letter stands for, nothing for an invisible one, or else the letter."""
    if letter in INVISIBLE:
        return ""
    found = normalize("NFKC", letter).translate(LOOKALIKES)
    return found if len(found) == 1 and found.isascii() else letter


def letter_changes(text: str) -> list[tuple[int, int, str]]:
    """Lookalike and invisible characters of ``text``."""
    odd = "" if text.isascii() else "".join(c for c in set(text) if not c.isascii() and plain_letter(c) != c)
    return [(m.start(), m.end(), plain_letter(m[0])) for m in re.finditer(f"[{re.escape(odd)}]", text)] if odd else []


def bracket_changes(text: str) -> Iterator[tuple[int, int, str]]:
    """"(at)", "[dot]" and the like, with the spaces around them."""
    hi = 0
    for m in BRACKETED.finditer(text):
        done, (lo, hi) = hi, m.span()
        while lo > done and text[lo - 1] == " ":
            lo -= 1
        while hi < len(text) and text[hi] == " ":
            hi += 1
        yield lo, hi, "@" if m[1] else "."


def digit_changes(text: str) -> list[tuple[int, int, str]]:
    """Three or more spelled digits in a row, written as a number."""
    runs = DIGIT_RUN.finditer(text) if DIGIT_PAIR.search(text) else ()
    return [(m.start(), m.end(), DIGITS.get(m[0], "")) for run in runs for m in DIGIT_PART.finditer(text, *run.span())]


def sign_changes(text: str) -> list[tuple[int, int, str]]:
    """Spelled dots between digits, and a spelled plus before one."""
    dots = [(*m.span(), ".") for m in BETWEEN_DIGITS.finditer(text) if m.start() and text[m.start() - 1] in "0123456789"]
    return sorted(dots + [(*m.span(), "+") for m in PLUS.finditer(text)])


def spoken_changes(text: str) -> list[tuple[int, int, str]]:
    """Addresses in plain words, such as "name at place dot com"."""
    out: list[tuple[int, int, str]] = []
    for at in SPOKEN_AT.finditer(text) if " dot " in text else ():
        first = max(at.start() - LONGEST_NAME, out[-1][1] if out else 0)
        if name := SPOKEN_NAME.search(text[first : at.start()]):
            out += [(*m.span(), ".") for m in SPOKEN_DOT.finditer(text, first + name.start(), at.start())]
        out.append((*at.span(), "@"))
        out += [(*m.span(), ".") for m in SPOKEN_DOT.finditer(text, *at.span(1))]
    return out


def lower(text: str) -> str:
    """``text`` in lower case, character by character where one would become two."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


TRANSDUCERS = (letter_changes, bracket_changes, digit_changes, sign_changes, spoken_changes)


def undisguised(text: str) -> Rewritten | None:
    """Lower-cased ``text`` after all transducers, or None if none of them changes it."""
    found, low = None, lower(text)
    for changes in TRANSDUCERS:
        if some := list(changes(found.text if found else low)):
            places = np.arange(len(text) + 1)
            found = (found or Rewritten(low, places[:-1], places[1:])).replaced(some)
    return found


def personal_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """Start, rank of the kind, end and whether the plain patterns find it, in order. Disguised ones lie outside the plain ones of their kind or reach further."""
    plain = sorted(identifiers(text))
    out, exact = [(*span, True) for span in plain], set(plain)
    if rewritten := undisguised(text):
        for lo, rank, hi in identifiers(rewritten.text):
            start, end = int(rewritten.start[lo]), int(rewritten.end[hi - 1])
            if (start, rank, end) not in exact and not any(r == rank and s <= start and end <= e for s, r, e in plain):
                out.append((start, rank, end, False))
    return sorted(out)


def personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in ``text``.

    Every row of ``docs`` gives one row with all its columns and ``found``, an
    array of ``start, end, kind, plain`` in order of start and then of
    :data:`KINDS`: code points from 0, end exclusive; ``plain`` is false for what
    only shows once a disguise is undone. A NULL or empty text has none, repeated
    rows are read each on its own, and a column ``found`` that was there is replaced.
    """
    kept = docs.drop("found")
    schema = kept.schema
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("plain", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                rows = whole.slice(first, BATCH_ROWS)
                spans = [[(s, e, KINDS[r], p) for s, r, e, p in personal_spans(t.as_py() or "")] for t in rows["text"]]
                found = pa.array([[dict(zip(("start", "end", "kind", "plain"), s, strict=True)) for s in row] for row in spans], kind)
                yield rows.append_column("found", found)

    return kept.mapInArrow(find, "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in schema) + f"found {FOUND}")


def masked(text: str) -> str:
    """``text`` with each identifier replaced by its kind in brackets; of those that overlap, the first."""
    parts, done = [], 0
    for start, rank, end, _ in personal_spans(text):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[rank]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` masked by its kind; all rows and columns stay."""
    at = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            clean = pa.array([None if t is None else masked(t) for t in rows["text"].to_pylist()], rows["text"].type)
            yield rows.set_column(at, "text", clean)

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of each kind and a digest of the places by the plain patterns, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data(docs).drop("text")
    plain = F.filter("found", lambda s: s["plain"])

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("found")).alias("spans"))
