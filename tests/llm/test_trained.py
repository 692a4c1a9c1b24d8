"""Language, quality and toxicity on held-out rows, and packing as a round trip."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
from made_up import words
from pyspark.sql import functions as F

import corpus_pipeline
from wildrange.llm import language, packing, quality, toxicity

# Made-up languages: each draws its words from its own syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ré"], "bb": ["sch", "un", "ver", "ö"], "cc": ["llo", "que", "ñi", "ar"]}


def sentence(lang: str, many: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(many))


def test_language_of_unseen_texts(spark, table, odd):
    rows = [(i, sentence(lang, 20, i), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.LanguageModel.fit(docs.where("doc_id < 45").unionByName(docs.limit(1).select("doc_id", "text", F.lit(None).cast("string").alias("lang"))))
    found = model.predict(docs.where("doc_id >= 45")).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    strange = {r["doc_id"]: r for r in model.predict(table(odd)).collect()}
    assert [strange[i]["lang_pred"] == "und" for i in range(6)] == [True, True, True, True, False, False]
    assert all(0 <= r["score"] <= 1 for r in strange.values())
    nothing = language.LanguageModel.fit(docs.limit(0)).predict(docs.limit(3))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_texts_stay_when_no_row_has_a_language(spark, table, odd):
    docs = table(odd, lang=None)
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == [4, 5, 6, 7, 8, 9]
    assert len(kept) == 8 and {r["lang"] for r in kept} == {None}


def test_quality_of_unseen_texts(spark, table, odd):
    texts = [(i, words(60, i) if i % 3 else " ".join(w + "$$$" for w in words(60, i).split())) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("label"))
    model = quality.QualityModel.fit(docs, labels.where("doc_id < 200").unionByName(labels.limit(1).select("doc_id", F.lit(None).cast("int").alias("label"))))
    found = model.score(docs.where("doc_id >= 200")).collect()
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 != 0) for r in found]) > 0.95
    strange = model.score(table(odd)).collect()
    assert len(strange) == len(odd) and all(0 <= r["score"] <= 1 for r in strange)
    assert quality.QualityModel.fit(docs.limit(0), labels).score(docs.limit(2)).count() == 2


def test_toxicity_of_unseen_texts_and_word_forms(spark, table, odd):
    # "grobian..." stands for an insult; every text has another ending of it.
    texts = [(i, words(50, i) + (f" grobian{words(1, 1000 + i)} " if i % 4 == 0 else " ") + words(20, 2000 + i)) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    model = toxicity.ToxicityModel.fit(docs, labels.where("doc_id < 300"))
    found = model.score(docs.where("doc_id >= 300")).collect()
    assert np.mean([r["predicted"] == (r["doc_id"] % 4 == 0) for r in found]) > 0.97
    assert all(len(r["evidence"]) for r in found if r["predicted"])
    strange = model.score(table(odd)).collect()
    assert len(strange) == len(odd) and all(0 <= r["score"] <= 1 for r in strange)
    assert toxicity.ToxicityModel.fit(docs, labels.limit(0)).score(docs.limit(2)).count() == 2


def test_block_bounds_lose_no_neighbour():
    rng = np.random.default_rng(3)
    weights = rng.random((500, 40)).astype(np.float32) * (rng.random((500, 40)) < 0.1)
    weights = weights[weights.any(axis=1)]
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    index = toxicity.ExampleIndex(weights, np.zeros(len(weights), int), np.arange(len(weights)))
    for query in weights[:60]:
        at = np.flatnonzero(query)
        _, cosine = index.nearest(at, query[at])
        expected = np.sort(weights @ query)[::-1][: toxicity.NEIGHBOURS]
        np.testing.assert_allclose(cosine, expected[expected > 0], atol=1e-5)


def test_packed_pieces_give_back_every_document(table, odd):
    from tokenizers import Tokenizer

    texts = [*odd, *[words(n, n) for n in range(1, 400, 7)], "don't  STOP,\tit's 12% \x1f<|endoftext|> naïve <|ENDOFTEXT|>x<|startoftext|><|endoftext|>'s. L'été\r\n", "ÉTÉ, e\u0301té ΣΑΣ. İstanbul's ŉa&&& 가\u1100\u1161 x''"]
    docs, path, length = table(texts), packing.tokenizer_path(), 256
    rows = packing.pack_table(docs, path, length).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for row in docs.collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, packing.END_ID]
        for start in range(0, len(ids), length):
            piece = np.array(ids[start : start + length], "<u4").tobytes()
            expected[row["doc_id"], start, len(piece) // 4, len(ids), zlib.crc32(piece)] += 1
    assert Counter((r["doc_id"], r["start"], r["length"], r["doc_tokens"], zlib.crc32(r["content"])) for r in rows) == expected
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= length
    filled = sum(r["length"] for r in rows) / (length * len(sequences))
    assert filled > 0.97
    assert packing.pack_table(docs.limit(0), path).count() == 0
