"""Phrase mining against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from wildrange.llm import phrases


def expected(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    found = []
    for (lang, words), a in frequent.items():
        longer = [b for (other, w), b in frequent.items() if other == lang and len(w) > len(words) and any(w[i : i + len(words)] == words for i in range(len(w)))]
        if any(100 * b >= 50 * a for b in longer):
            continue
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out = []
    for lang in totals:
        own = sorted(f for f in found if f[0] == lang)[:top]
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score) for i, (_, score, a, p, left, right) in enumerate(own)]
    return sorted(out)


def test_phrases_match_plain_counting(spark, odd, monkeypatch):
    rng = random.Random(4)
    words = ["New", "york", "city", "é", "\U0001f33f", "the", "of", "a\x00b", "x-1", *[f"w{i}" for i in range(40)]]
    rows = [(rng.choice(["en", "fr", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for w in rng.choices(words, [9] * 9 + [1] * 40, k=60))) for _ in range(150)]
    rows += [("en", "new york city " * 50), (None, None), ("xx", ""), ("xx", " .\n"), ("xx", "one")]
    rows += [("yy", t if isinstance(t, str) or t is None else t[1]) for t in odd]
    docs = spark.createDataFrame([(*r, 1, "kept") for r in rows], "lang string, text string, rank int, phrase string").repartition(5)
    want = [r for r in expected(rows, 5, 40)]
    for size in (1 << 24, 2000):
        monkeypatch.setattr(phrases, "BLOCK_BYTES", size)
        monkeypatch.setattr(phrases, "PARTITION_MASS", size)
        monkeypatch.setattr(phrases, "SPARE", 1)
        assert sorted(map(tuple, phrases.collocations(docs, least=5, top=40).collect())) == want
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 987_654_321_987, 999_999_999_999, 1_234_567_890_123
    counts = spark.createDataFrame([("en", "a b", 2, a), ("en", "a", 1, left), ("en", "b", 1, right)], "lang string, phrase string, words int, count long")
    row = phrases.scored(counts, spark.createDataFrame([("en", 5)], "lang string, n long"), 3, 10, 50).first()
    assert row["score"] == 1_000_000 * a * a // (left * right)


def test_summary_keeps_all_that_is_frequent():
    rng = np.random.default_rng(1)
    for _ in range(30):
        values = (rng.zipf(1.3, 5000) % 3000).astype(np.uint32)
        summary = phrases.Summary(len(values) // 10 + 1)
        for block in np.array_split(values, 12):
            summary.merge(*np.unique(block, return_counts=True))
        true, many = np.unique(values, return_counts=True)
        assert set(true[many >= 10].tolist()) <= set(summary.frequent(10).tolist())
        assert len(summary.hashes) <= summary.capacity and summary.missing < 10
