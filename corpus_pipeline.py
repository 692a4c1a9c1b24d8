"""From raw documents to packed training sequences.

Each stage takes what the one before kept, as written Parquet. All but the last
return the columns of ``documents``; the last returns the pieces of each document
with their token ids and their place in the training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildrange.llm import benchmark, language, packing, secrets, simhash
from wildrange.session import work_dir
from wildrange.sinks import written
from wildrange.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters; rows without ``lang`` get the predicted one, or stay without if no row has one to learn from."""
    unknown = language.UNDETERMINED
    found = language.LanguageModel.fit(docs).predict(docs).where((F.col("lang_pred") != unknown) | F.col("text").rlike(r"\p{L}"))
    return found.selectExpr(*[f"coalesce(lang, nullif(lang_pred, '{unknown}')) as `{c}`" if c == "lang" else f"`{c}`" for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles are linked by at most three differing bits."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=3).select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return benchmark.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens and count ``n_chars`` again; every document stays."""
    clean = secrets.without_secrets(docs, work_dir(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 2048 tokens."""
    return packing.pack_table(docs, packing.tokenizer_path()).withColumnRenamed("content", "ids")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_items),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, name = read_table(spark, sf_dir, "documents"), uuid.uuid4().hex
    for i, (_, stage) in enumerate(STAGES):
        docs = written(spark, stage(spark, docs, sf_dir), f"corpus/{name}", str(i))
    return docs
