"""Toxicity from the nearest labelled examples by TF-IDF cosine.

Terms are words and word beginnings that occur unevenly between toxic and other
labelled examples; the beginnings carry over to forms of a word that no example
has. A document's score comes from its most similar examples, each voting with
its cosine, and is calibrated on the examples themselves, every one scored
without itself. The examples that decided are returned as evidence.

The search is exact. Examples are kept in blocks, and every term has its
largest weight in each block. The sum of these bounds every cosine in a block,
so blocks are read from the highest bound down until none left can still
improve the nearest ones (Ding and Suel, "Faster top-k document retrieval using
block-max indexes", 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildrange.llm.labels import labelled_sample
from wildrange.llm.language import held_out
from wildrange.llm.text import batches, words_of
from wildrange.sources.tables import read_table

PREFIXES = (3, 4, 5, 6, 7)
BLOCK = 64
NEIGHBOURS = 15
EVIDENCE = 3


def terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text of each."""
    words = words_of(texts)
    parts = [(words.hash, words.text)]
    for length in PREFIXES:
        at, found = words.prefixes(length)
        parts.append((found, words.text[at]))
    found, text = (np.concatenate(x) for x in zip(*parts, strict=True))
    return found.view(np.int64), text


def term_counts(texts: list[str | None], known: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For bounded runs of texts: their first place, then text, place in ``known`` (sorted) and count of each known term they have."""
    slot = np.full(1 << 20, -1)
    slot[known & 0xFFFFF] = 0
    for first, some in batches(texts):
        found, text = terms(some)
        likely = np.flatnonzero(slot[found & 0xFFFFF] >= 0)
        found, text = found[likely], text[likely]
        at = np.minimum(np.searchsorted(known, found), len(known) - 1) if len(known) else found
        true = known[at] == found if len(known) else np.zeros(0, bool)
        pair, count = np.unique(text[true] * max(1, len(known)) + at[true], return_counts=True)
        yield first, pair // max(1, len(known)), pair % max(1, len(known)), count


def telling_terms(examples: DataFrame, most: int, least_examples: int = 5, least_chi2: float = 25.0) -> np.ndarray:
    """Sorted hashes of the ``most`` terms whose presence depends most on the label, by the chi-squared statistic."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            label = rows["label"].to_numpy()
            for first, some in batches(rows["text"].tolist()):
                found, text = terms(some)
                seen = pd.DataFrame({"term": found, "text": text}).drop_duplicates()
                toxic = label[first + seen["text"].to_numpy()] == 1
                yield seen.assign(toxic=toxic.astype(int), other=(~toxic).astype(int)).groupby("term", as_index=False)[["toxic", "other"]].sum()

    total = examples.groupBy().agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    if not total["toxic"] or total["toxic"] == total["all"]:
        return np.zeros(0, np.int64)
    n1, n = F.lit(float(total["toxic"])), F.lit(float(total["all"]))
    a, b = F.col("toxic"), F.col("other")
    chi2 = n * F.pow(a * (n - n1) - b * n1, 2) / (n1 * (n - n1) * (a + b) * F.greatest(n - a - b, F.lit(1.0)))
    sums = examples.mapInPandas(count, "term long, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    best = sums.where(a + b >= least_examples).withColumn("chi2", chi2).where(F.col("chi2") >= least_chi2)
    return np.sort(np.array([r["term"] for r in best.orderBy(F.desc("chi2"), "term").limit(most).collect()], np.int64))


@dataclass
class ExampleIndex:
    """Unit TF-IDF vectors of labelled examples, in blocks with each term's largest weight."""

    weights: np.ndarray
    labels: np.ndarray
    names: np.ndarray
    highest: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        starts = np.arange(0, len(self.weights), BLOCK)
        self.highest = np.maximum.reduceat(self.weights, starts) if len(starts) else self.weights

    def nearest(self, at: np.ndarray, weight: np.ndarray, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the largest cosine to a unit vector given by its terms, and the cosines; ties by place."""
        bound = self.highest[:, at] @ weight
        order = np.argsort(-bound, kind="stable")
        best, cosine = np.zeros(0, np.int64), np.zeros(0, np.float32)
        step, read = 1, 0
        while read < len(order) and bound[order[read]] > 0 and (len(best) < NEIGHBOURS or bound[order[read]] >= cosine[-1] - 1e-6):
            rows = (order[read : read + step, None] * BLOCK + np.arange(BLOCK)).ravel()
            rows = rows[(rows < len(self.weights)) & (rows != without)]
            found = self.weights[np.ix_(rows, at)] @ weight
            best, cosine = np.concatenate([best, rows[found > 0]]), np.concatenate([cosine, found[found > 0]])
            keep = np.lexsort((best, -cosine))[:NEIGHBOURS]
            best, cosine = best[keep], cosine[keep]
            read, step = read + step, min(16, step * 2)
        return best, cosine


@dataclass
class ToxicityModel:
    """Terms, their weights, the example index and the calibration of votes."""

    known: np.ndarray
    rarity: np.ndarray
    index: ExampleIndex
    base: float
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, most_labels: int = 10_000, most_terms: int = 1024) -> ToxicityModel:
        """Learn from at most ``most_labels`` rows of ``labels`` (``doc_id, label``); term rarity counts all of ``docs``."""
        examples = labelled_sample(docs, labels, most_labels)
        known = telling_terms(examples, most_terms)

        def presence(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen, many = np.zeros(len(known) + 1, np.int64), 0
            for rows in parts:
                seen[-1] += len(rows)
                for _, _, at, _ in term_counts(rows["text"].tolist(), known):
                    seen[:-1] += np.bincount(at, minlength=len(known))
            yield pd.DataFrame({"at": np.arange(len(seen)), "docs": seen})

        counted = docs.select("text").mapInPandas(presence, "at long, docs long").groupBy("at").agg(F.sum("docs").alias("docs")).toPandas()
        seen = np.zeros(len(known) + 1)
        seen[counted["at"].to_numpy(np.int64)] = counted["docs"].to_numpy(np.float64)
        rarity = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + 1

        def vectors(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in parts:
                at: list[np.ndarray] = [np.zeros(0, np.int64)] * len(rows)
                count = at.copy()
                for first, text, place, times in term_counts(rows["text"].tolist(), known):
                    for i, lo, hi in runs(text):
                        at[first + i], count[first + i] = place[lo:hi], times[lo:hi]
                yield pd.DataFrame({"key": rows["key"], "label": rows["label"], "at": at, "count": count})

        rows = examples.mapInPandas(vectors, "key long, label int, at array<long>, count array<long>").toPandas().sort_values("key", ignore_index=True)
        weights = np.zeros((len(rows), len(known)), np.float32)
        for i, (at, count) in enumerate(zip(rows["at"], rows["count"], strict=True)):
            weights[i, at] = (1 + np.log(np.maximum(1, count))) * rarity[at]
        size = np.linalg.norm(weights, axis=1)
        label = rows["label"].to_numpy()
        full = np.flatnonzero(size > 0)
        full = full[np.argsort(weights[full].argmax(axis=1), kind="stable")] if len(full) else full
        index = ExampleIndex(weights[full] / size[full, None], label[full], rows["key"].to_numpy()[full])
        empty = label[size == 0]
        model = cls(known, rarity, index, float((empty.sum() + 0.5) / (len(empty) + 10)))
        model.calibrate()
        return model

    def vote(self, at: np.ndarray, weight: np.ndarray, without: int = -1) -> tuple[float, np.ndarray]:
        """Share of toxic examples among the nearest, each counting its squared cosine, and the first few of them."""
        best, cosine = self.index.nearest(at, weight, without)
        power = cosine**2
        share = (float(power @ self.index.labels[best]) + self.base * 0.1) / (float(power.sum()) + 0.1)
        return share, self.index.names[best[:EVIDENCE]]

    def calibrate(self) -> None:
        """Fit the logistic curve from votes to labels, every example voted on by the others."""
        rows = [(i, np.flatnonzero(w), w[w > 0]) for i, w in enumerate(self.index.weights)]
        if not rows:
            return
        x = np.array([logit(self.vote(at, weight, i)[0]) for i, at, weight in rows])
        y = self.index.labels.astype(float)
        y = (y * (len(y) - 1) + 0.5) / len(y)
        slope, shift = 1.0, 0.0
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30)))
            v = p * (1 - p) + 1e-9
            grad = np.array([((p - y) * x).sum() + 0.1 * (slope - 1), (p - y).sum() + 0.1 * shift])
            curve = np.array([[(v * x * x).sum() + 0.1, (v * x).sum()], [(v * x).sum(), v.sum() + 0.1]])
            move = np.clip(np.linalg.solve(curve, grad), -1, 1)
            slope, shift = slope - move[0], shift - move[1]
        self.slope, self.shift = max(0.1, float(slope)), float(shift)

    def scored(self, texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Score and evidence of each text; one without a known term gets the toxic share of such examples."""
        score, evidence = np.full(len(texts), self.base), [np.zeros(0, np.int64)] * len(texts)
        for first, text, at, count in term_counts(texts, self.known):
            weight = ((1 + np.log(count)) * self.rarity[at]).astype(np.float32)
            for i, lo, hi in runs(text):
                own = weight[lo:hi] / np.linalg.norm(weight[lo:hi])
                share, evidence[first + i] = self.vote(at[lo:hi], own)
                score[first + i] = 1 / (1 + np.exp(-np.clip(self.slope * logit(share) + self.shift, -30, 30)))
        return score, evidence

    def score(self, docs: DataFrame, cut: float = 0.3) -> DataFrame:
        """``docs`` without ``text``, with ``score``, ``predicted`` and ``evidence`` (hashed ids of the nearest examples)."""
        kept = docs.drop("score", "predicted", "evidence")
        fields = [f for f in kept.schema if f.name != "text"]

        def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in parts:
                score, evidence = self.scored(rows["text"].tolist())
                yield rows.drop(columns="text").assign(score=score, predicted=(score >= cut).astype(np.int32), evidence=evidence)

        return kept.mapInPandas(add, "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields) + "score double, predicted int, evidence array<long>")


def runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each value of a sorted array with where it starts and ends."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return zip(values[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(values)], strict=False)


def logit(p: float) -> float:
    p = min(max(p, 1e-4), 1 - 1e-4)
    return float(np.log(p / (1 - p)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = ToxicityModel.fit(docs, labels.where(~held_out(4, 2)))
    return model.score(docs.select("doc_id", "text", held_out(4, 2).alias("held_out")))
