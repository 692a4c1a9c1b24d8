"""Text quality from random-indexing word vectors and a small neural network.

Each token has a sparse random index vector; a token's word vector sums the
index vectors of the tokens next to it over the whole corpus (Sahlgren, "An
introduction to random indexing", 2005). Tokens share a fixed number of rows by
their hash, so the table of vectors has the same size for any corpus. A document
is the mean of its tokens' vectors, and a network with one hidden layer turns it
into the probability of good quality. The probabilities are calibrated with a
temperature on rows that the network was not fitted to (Guo et al., 2017).

Besides words, tokens stand for symbols, capitals and repeated words, which
tell clean prose from junk in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildrange.llm.labels import labelled_sample
from wildrange.llm.language import held_out
from wildrange.llm.text import batches, code_points, letters, mixed, words_of
from wildrange.sources.tables import read_table

ROWS = 2048
SYMBOLS = 128
CAPITALS, REPEATED = 0, 1
DIMENSIONS = 32
SPARSE = 4


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row of each token's vector, in reading order, and the text it belongs to."""
    words = words_of(texts)
    codes, starts = code_points(texts)
    letter, word, lower = letters()
    row = (words.hash % np.uint64(ROWS - SYMBOLS)).astype(np.int64) + SYMBOLS
    first = starts[words.text] + words.start
    capital = lower[codes] != codes
    capitals = np.concatenate([[0], np.cumsum(capital)])
    shouted = capitals[first + words.end - words.start] - capitals[first] > 1
    again = np.concatenate([[False], (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])]) if len(row) else shouted
    mark = np.flatnonzero(~word[codes] & (codes > 32))
    places = np.concatenate([first, first[shouted], first[again], mark])
    found = np.concatenate([row, np.full(shouted.sum(), CAPITALS), np.full(again.sum(), REPEATED), 2 + codes[mark] % (SYMBOLS - 2)])
    order = np.argsort(places, kind="stable")
    return found[order].astype(np.int64), np.searchsorted(starts, places[order], side="right") - 1


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The filled places of each row's index vector and their signs."""
    bits = mixed(np.arange(1, ROWS * SPARSE + 1, dtype=np.uint64)).reshape(ROWS, SPARSE)
    return (bits % np.uint64(DIMENSIONS)).astype(np.int64), np.where(bits >> np.uint64(63), 1, -1)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors from every row of ``docs``; ``ROWS`` by ``DIMENSIONS`` numbers reach the driver."""

    def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, sign = index_vectors()
        total = np.zeros(ROWS * DIMENSIONS, np.int64)
        for rows in parts:
            for _, texts in batches(rows["text"].tolist()):
                row, text = tokens(texts)
                near = text[1:] == text[:-1]
                for word, other in ((row[1:][near], row[:-1][near]), (row[:-1][near], row[1:][near])):
                    for i in range(SPARSE):
                        total += np.bincount(word * DIMENSIONS + place[other, i], weights=sign[other, i], minlength=len(total)).astype(np.int64)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "value": total[at]})

    parts = docs.select("text").mapInPandas(sums, "at long, value long")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(ROWS * DIMENSIONS)
    out[found["at"].to_numpy(np.int64)] = found["value"].to_numpy(np.float64)
    out = out.reshape(ROWS, DIMENSIONS)
    return (out / np.maximum(1, np.linalg.norm(out, axis=1, keepdims=True))).astype(np.float32)


def pooled(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """Mean of the token vectors of each text, the tokens' own index vectors beside those of their neighbours; zero for an empty text."""
    place, sign = index_vectors()
    own = np.zeros((ROWS, DIMENSIONS), np.float32)
    np.add.at(own, (np.arange(ROWS)[:, None], place), sign / np.sqrt(SPARSE))
    table = np.hstack([vectors, own])
    out = np.zeros((len(texts), table.shape[1]), np.float32)
    for first, some in batches(texts):
        row, text = tokens(some)
        ends = np.searchsorted(text, np.arange(0, len(some) + 512, 512))
        for i, (lo, hi) in enumerate(zip(ends, ends[1:], strict=False)):
            many = min(512, len(some) - i * 512)
            if many > 0:
                count = np.bincount((text[lo:hi] - i * 512) * ROWS + row[lo:hi], minlength=many * ROWS).reshape(many, ROWS).astype(np.float32)
                out[first + i * 512 : first + i * 512 + many] = (count / np.maximum(1, count.sum(axis=1, keepdims=True))) @ table
    return out


@dataclass
class Network:
    """One hidden layer of rectified units on standardised inputs, and the temperature of its answers."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum(0, (x - self.mean) / self.spread @ w1 + b1) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7) -> Network:
        """Adam on the cross-entropy of four fifths of the rows, the temperature on the others.

        Without rows, or with one label only, the network answers that label's share.
        """
        rng = np.random.default_rng(seed)
        spread = x.std(axis=0) + 1e-4 if len(x) else np.ones(x.shape[1])
        start = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(())]
        net = cls(x.mean(axis=0) if len(x) else np.zeros(x.shape[1]), spread, start)
        share = (y.sum() + 0.5) / (len(y) + 1)
        start[3] = start[3] + np.log(share / (1 - share))
        if len(np.unique(y)) < 2:
            return net
        z = (x - net.mean) / net.spread
        order = rng.permutation(len(z))
        check, train = order[: len(z) // 5], order[len(z) // 5 :]
        first, second, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(epochs):
            rng.shuffle(train)
            for at in np.array_split(train, max(1, len(train) // 128)):
                w1, b1, w2, b2 = net.weights
                h = np.maximum(0, z[at] @ w1 + b1)
                off = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -30, 30))) - y[at]) / len(at)
                back = np.outer(off, w2) * (h > 0)
                step += 1
                for i, g in enumerate((z[at].T @ back + 1e-4 * w1, back.sum(axis=0), h.T @ off + 1e-4 * w2, off.sum())):
                    first[i] = 0.9 * first[i] + 0.1 * g
                    second[i] = 0.999 * second[i] + 0.001 * g * g
                    net.weights[i] = net.weights[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        if len(check):
            sign = np.where(y[check] == 1, -1, 1) * net.logits(x[check])
            choices = np.geomspace(0.25, 8, 41)
            net.temperature = float(choices[np.argmin([np.logaddexp(0, sign / t).mean() for t in choices])])
        return net


@dataclass
class QualityModel:
    """Word vectors and network; scores texts."""

    vectors: np.ndarray
    network: Network

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> QualityModel:
        """Word vectors from all of ``docs``; the network from at most ``most_labels`` rows of ``labels`` (``doc_id, label``)."""
        vectors = word_vectors(docs)

        def features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in parts:
                yield pd.DataFrame({"key": rows["key"], "label": rows["label"], "x": list(pooled(rows["text"].tolist(), vectors))})

        rows = labelled_sample(docs, labels, most_labels).mapInPandas(features, "key long, label int, x array<float>").toPandas().sort_values("key")
        x = np.stack(rows["x"].to_list()) if len(rows) else np.zeros((0, 2 * DIMENSIONS))
        return cls(vectors, Network.fit(x.astype(np.float64), rows["label"].to_numpy(np.float64)))

    def score(self, docs: DataFrame, cut: float = 0.5) -> DataFrame:
        """``docs`` without ``text``, with ``score`` and ``predicted``; NULL texts score as empty ones."""
        kept = docs.drop("score", "predicted")
        fields = [f for f in kept.schema if f.name != "text"]

        def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in parts:
                score = self.network.probabilities(pooled(rows["text"].tolist(), self.vectors))
                yield rows.drop(columns="text").assign(score=score, predicted=(score >= cut).astype(np.int32))

        return kept.mapInPandas(add, "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields) + "score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = QualityModel.fit(docs, labels.where(~held_out(3, 1)))
    return model.score(docs.select("doc_id", "text", held_out(3, 1).alias("held_out")))
