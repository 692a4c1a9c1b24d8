"""License notices in documents, found by diagonal voting.

Every run of a few words of a document is joined by its hash to the places where
the same words stand in known notices. A match votes for its diagonal: the
document's position minus the notice's. A verbatim copy puts all its votes on one
diagonal, and an inserted or missing word moves the rest to a neighbouring one, so
neighbouring diagonals are merged. A merged span counts when it holds enough of
the notice's runs.

The notices are a fixed table of a few hundred rows and are sent to the
documents; texts are never shuffled, only the matches are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wildrange.llm.columns import words
from wildrange.sources.tables import read_table

GRAM_WORDS = 3
DRIFT = 3
LEAST_COVER = 0.6


@dataclass(frozen=True)
class Notice:
    """A license text to look for. ``phrase`` marks short names that count wherever their words stand together."""

    label: str
    text: str
    phrase: bool = False


#: Names of licenses, and the sentences by which projects grant them.
NOTICES = (
    Notice("mit", "mit license", True),
    Notice("apache", "apache license", True),
    Notice("gpl", "general public license", True),
    Notice("cc-by", "licensed under cc by"),
    Notice("cc-by", "licensed under a creative commons attribution"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    Notice("apache-2.0", "licensed under the apache license version 2.0"),
    Notice("gpl-3.0", "gnu general public license version 3"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license"),
)


def grams(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Every run of each of ``lengths`` words of the array column ``words``: its place ``at`` and hash ``gram``, beside the other columns."""

    def gram(length: int) -> Column:
        run = [F.get("words", F.col("at") + i) for i in range(length)]
        return F.when(run[-1].isNotNull(), F.xxhash64(*run))

    placed = texts.select("*", F.posexplode("words").alias("at", "word")).drop("word")
    return placed.select("*", F.explode(F.array(*map(gram, lengths))).alias("gram")).where("gram is not null")


def license_spans(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Places of ``notices`` in documents.

    Args:
        docs: Has ``doc_id`` and ``text``; other columns are ignored.
        notices: The texts to look for.

    Returns:
        ``doc_id, version, label, phrase, first_word, last_word, cover``: words
        count from 0, ``version`` is the hash of the text and tells rows with the
        same ``doc_id`` apart, and ``cover`` is the share of the notice that is
        there. Equal rows give one set of spans; NULL and wordless texts give none.
    """
    known = docs.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(n.label).alias("label"), F.lit(n.phrase).alias("phrase"), F.lit(n.text).alias("text")) for i, n in enumerate(notices)]))
    )
    known = known.withColumn("words", words(F.col("text")))
    lengths = sorted({min(GRAM_WORDS, len(n.text.split())) for n in notices})
    places = grams(known, lengths).withColumn("many", F.greatest(F.size("words") - GRAM_WORDS + 1, F.lit(1)))
    own = F.least(F.size("words"), F.lit(GRAM_WORDS))
    run = F.slice("words", F.col("at") + 1, own)
    places = places.where(F.xxhash64(*[F.get(run, F.lit(i)) for i in range(GRAM_WORDS)]) == F.col("gram"))
    places = places.select("notice", "label", "phrase", "many", "gram", run.alias("run"), F.col("at").alias("notice_at"))

    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), words(F.col("text")).alias("words"))
    same = F.slice("words", F.col("at") + 1, F.size("run")) == F.col("run")
    votes = grams(texts, lengths).join(F.broadcast(places), "gram").where(same).drop("words")

    notice = ["doc_id", "version", "notice", "label", "phrase", "many"]
    end = F.col("at") + F.size("run") - 1
    diagonals = votes.groupBy(*notice, (F.col("at") - F.col("notice_at")).alias("diagonal")).agg(
        F.min("at").alias("first"), F.max(end).alias("last"), F.collect_set("notice_at").alias("held")
    )
    order = Window.partitionBy("doc_id", "version", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.least(F.lit(DRIFT), F.col("many") - 1)
    merged = diagonals.withColumn("span", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("span", F.sum("span").over(order))
    spans = merged.groupBy(*notice, "span").agg(
        F.min("first").cast("long").alias("first_word"),
        F.max("last").cast("long").alias("last_word"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("held")))) / F.col("many")).alias("cover"),
    )
    return spans.where(F.col("cover") >= LEAST_COVER).drop("notice", "many", "span")


def license_scan(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """License names and notices of every document, one row for each row of ``docs``.

    Returns:
        ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
        ``last_word`` (where the first and the last of them start), ``base_labels``
        (of phrases) and ``labels`` (of all notices), both sorted and joined by
        commas, and ``score``, the largest share of a notice that is there.
        Documents without any have zeros, NULL places and empty labels.
    """
    phrase = F.col("phrase")

    def names(some: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(some)), ",")

    found = license_spans(docs, notices).groupBy(F.col("doc_id").alias("of"), F.col("version").alias("text_of")).agg(
        F.sum(phrase.cast("long")).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).alias("last_word"),
        names(F.when(phrase, F.col("label"))).alias("base_labels"),
        names(F.col("label")).alias("labels"),
        F.max("cover").alias("score"),
    )
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    joined = texts.join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("text_of")), "left")
    return joined.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices of every document."""
    return license_scan(read_table(spark, folder, "documents"))
