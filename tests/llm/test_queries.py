"""The queries over whole tables, on the smallest table set."""

from __future__ import annotations

from wildrange.llm import alignment, personal, phrases


def test_new_queries_give_a_row_for_each_document(spark, data_root):
    many = spark.read.parquet(f"{data_root}/documents.parquet").count()
    found = personal.document_personal_data(spark, data_root)
    assert found.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    assert found.count() == many and found.where("n_email + n_ip + n_card + n_phone > 0").count() > 0
    assert alignment.document_alignment(spark, data_root).where("n_links >= n_groups").count() == many
    ranked = phrases.document_phrases(spark, data_root)
    assert ranked.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and ranked.where("a < 10 or a > l or a > r").count() == 0
