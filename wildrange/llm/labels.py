"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``key, text, label`` of at most ``most`` labelled documents, the ones whose ids have the smallest hashes.

    Labels without an id or a value are left out, and of several labels for one
    document the largest counts. The sample of labels is small by its bound,
    so it is sent to the documents and their texts are not shuffled.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    some = known.select("doc_id", "label", F.xxhash64("doc_id").alias("key")).orderBy("key", "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("key", "text", "label")
