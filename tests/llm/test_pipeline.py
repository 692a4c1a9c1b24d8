"""The corpus pipeline from documents to training sequences, on small documents."""

from __future__ import annotations

from made_up import words

import corpus_pipeline
from wildrange.llm import packing


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch):
    item = words(40, 1)
    # The password is made up for the test.
    texts = {i: words(80, 100 + i) for i in range(30)} | {40: None, 41: "12 34", 42: words(80, 100), 43: f"{words(30, 7)} {item} {words(30, 8)}", 44: f"{words(60, 9)} password = hunter2hunter2 {words(9, 10)}"}
    docs = [(i, text, "xx" if i % 2 else None, "web", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    kept = {r["doc_id"] for r in rows}
    assert kept - {0, 42} == {*range(1, 30), 44} and len(kept & {0, 42}) == 1

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    packed = {r["doc_id"]: r for r in rows}
    assert packed[44]["doc_tokens"] > 1 and sum(r["length"] for r in rows if r["doc_id"] == 5) == len(tokenizer.encode(texts[5], add_special_tokens=False).ids) + 1
    secret = tokenizer.encode(" hunter2hunter2", add_special_tokens=False).ids
    ids = memoryview(bytes(packed[44]["ids"])).cast("I").tolist()
    assert not any(ids[i : i + len(secret)] == secret for i in range(len(ids)))
