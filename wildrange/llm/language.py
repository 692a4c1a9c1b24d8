"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row
are bound into one vector: the first letter's vector rotated by two places, the
second's by one, multiplied with the third's. A document's profile is the sum
of these, a language's prototype the sum of the unit profiles of its training
documents, and a document gets the language whose prototype has the largest
cosine with it (Joshi, Halseth and Kanerva, "Language geometry using random
indexing", 2016).

Prototypes are whole-number sums over all training rows, so they do not depend
on the order in which tasks end. Only the prototypes, one vector for each
language, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildrange.llm.text import batches, code_points, letters, mixed
from wildrange.sources.tables import read_table

DIMENSIONS = 512
UNDETERMINED = "und"
SPACE = 32
UNIT = 1 << 16


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """The random vector of +1 and -1 of each code point."""
    with np.errstate(over="ignore"):
        words = mixed(codes.astype(np.uint64)[:, None] * np.uint64(0xD1342543DE82EF95) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64))
    return np.unpackbits(words.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def profiles(texts: list[str]) -> np.ndarray:
    """Sum of the bound vectors of all three-letter runs of each text; zero where a text has no letter.

    Letters are lower-cased, and whatever stands between two words is one space.
    """
    codes, starts = code_points([f" {text}" for text in texts])
    is_letter, _, lower = letters()
    inside = is_letter[codes]
    kept = inside | np.diff(inside, prepend=True)
    kept[starts[:-1]] = True
    seen = np.where(inside, lower[codes], SPACE)[kept]
    owner = np.repeat(np.arange(len(texts)), np.diff(np.concatenate([[0], np.cumsum(kept)])[starts]))
    symbols, place = np.unique(seen, return_inverse=True)
    vectors = letter_vectors(symbols)
    runs = np.flatnonzero(owner[:-2] == owner[2:])
    size = len(symbols)
    gram = (place[runs].astype(np.int64) * size + place[runs + 1]) * size + place[runs + 2]
    if size**3 <= 1 << 22:
        known = np.flatnonzero(np.bincount(gram, minlength=1))
        index = np.zeros(size**3, np.int64)
        index[known] = np.arange(len(known))
        gram = index[gram]
    else:
        known, gram = np.unique(gram, return_inverse=True)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    order = np.argsort(gram, kind="stable") if len(known) > 1 << 14 else None
    for first in range(0, len(known), 1 << 14):
        some = known[first : first + (1 << 14)]
        mine = slice(None) if order is None else order[slice(*np.searchsorted(gram[order], [first, first + len(some)]))]
        count = np.bincount(owner[runs[mine]] * len(some) + gram[mine] - first, minlength=len(texts) * len(some))
        a, b, c = some // (size * size), some // size % size, some % size
        bound = np.roll(vectors, 2, axis=1)[a] * np.roll(vectors, 1, axis=1)[b] * vectors[c]
        out += count.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)
    has_letter = np.bincount(owner, weights=seen != SPACE, minlength=len(texts)) > 0
    return out * has_letter[:, None]


def unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(size == 0, 1, size)


def many_profiles(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Unit profiles of bounded runs of texts, with the place of the first."""
    for first, some in batches(texts):
        for i in range(0, len(some), 256):
            yield first + i, unit(profiles(some[i : i + 256]))


@dataclass
class LanguageModel:
    """Languages in alphabetical order and their unit prototypes."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Learn from every row of ``docs`` that has a ``text`` and a ``lang``."""

        def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total: dict[str, np.ndarray] = {}
            for rows in parts:
                for first, found in many_profiles(rows["text"].tolist()):
                    whole = np.rint(found * UNIT).astype(np.int64)
                    for lang, at in pd.Series(range(len(found))).groupby(rows["lang"].to_numpy()[first : first + len(found)]):
                        total[lang] = total.get(lang, 0) + whole[at.to_numpy()].sum(axis=0)
            yield pd.DataFrame({"lang": list(total), "profile": list(total.values())}, dtype=object)

        known = docs.where("text is not null and lang is not null").select("text", "lang")
        parts = known.mapInPandas(sums, "lang string, profile array<long>")
        rows = (
            parts.select("lang", F.posexplode("profile").alias("place", "value"))
            .groupBy("lang", "place")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("profile"))
            .orderBy("lang")
            .collect()
        )
        found = np.array([[x["value"] for x in r["profile"]] for r in rows], np.float64).reshape(len(rows), DIMENSIONS)
        return cls([r["lang"] for r in rows], unit(found).astype(np.float32))

    def predict(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``lang_pred``, ``score`` and ``similarity``; columns with these names are replaced.

        ``similarity`` is the cosine with the predicted language's prototype and
        ``score`` its share among all languages (softmax). A text that is NULL or
        has no letter gets ``und``, zero and zero, as does every text if nothing
        was learned. The first language in the alphabet wins a tie.
        """
        languages, prototypes = np.array([*self.languages, UNDETERMINED], object), self.prototypes
        schema = docs.drop("lang_pred", "score", "similarity")

        def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in parts:
                best, score, similarity = np.full(len(rows), len(languages) - 1), np.zeros(len(rows)), np.zeros(len(rows))
                for first, found in many_profiles(rows["text"].tolist() if len(prototypes) else []):
                    cosine = found @ prototypes.T
                    share = np.exp((cosine - cosine.max(axis=1, keepdims=True)) * 20)
                    at = slice(first, first + len(found))
                    known = found.any(axis=1)
                    best[at] = np.where(known, cosine.argmax(axis=1), len(languages) - 1)
                    score[at] = np.where(known, 1 / share.sum(axis=1), 0)
                    similarity[at] = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0)
                yield rows.assign(lang_pred=languages[best], score=score, similarity=similarity)

        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.schema)
        return schema.mapInPandas(add, f"{fields}, lang_pred string, score double, similarity double")


def held_out(share: int, rest: int) -> Column:
    """Whether a document is kept from learning: by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % share == rest, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of those whose language is known."""
    docs = read_table(spark, folder, "documents")
    model = LanguageModel.fit(docs.where(~held_out(3, 1)))
    found = model.predict(docs.select("doc_id", "text", held_out(3, 1).alias("held_out")))
    return found.drop("text")
