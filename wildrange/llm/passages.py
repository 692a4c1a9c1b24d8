"""Text that repeats, and where to cut all but its first occurrence.

Text is cut into units, units are grouped by their digest, and every occurrence
but the first, by document and place, is a copy. There are two kinds of units:

* Whole lines, and paragraphs of several lines, in lower case and with one space
  for any white space. Each copy counts, however short.
* Runs of ``UNIT_WORDS`` words, for passages that start and end in the middle of
  a line. A unit starts wherever the hash of its words is the smallest of
  ``SPAN`` neighbouring ones (winnowing: Schleimer, Wilkerson and Aiken, 2003).
  Equal text therefore has equal units whatever surrounds it, and no stretch of
  ``SPAN + UNIT_WORDS - 1`` words lacks one. Copies that follow each other form
  one passage. Single ones can be set phrases; a passage counts from
  ``least_words`` words on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wildrange.llm.text import Words, batches, code_points, letters, mixed, powers, rolled, words_of
from wildrange.sinks import written
from wildrange.sources.tables import read_table

UNIT_WORDS = 12
SPAN = 16


def extreme(values: np.ndarray, pick: np.ufunc, length: int) -> np.ndarray:
    """Extreme of every run of ``length`` values (a power of two)."""
    step = 1
    while step < length:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


@lru_cache(maxsize=1)
def blanks() -> np.ndarray:
    """By code point: whether it is white space."""
    return np.fromiter((chr(i).isspace() for i in range(0x110000)), bool, 0x110000)


def lines(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, digest, first character and end character of every line that isn't blank and every paragraph of several lines."""
    codes, starts = code_points(texts)
    inside = ~blanks()[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, size = edges[::2], edges[1::2] - edges[::2]
    if not len(start):
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    offset = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(offset, size)
    tokens = mixed(np.add.reduceat((letters()[2][codes[inside]].astype(np.uint64) + np.uint64(1)) * powers()[place & 0xFFFF], offset))

    def digests(first: np.ndarray) -> np.ndarray:
        place = np.arange(len(tokens)) - np.repeat(first, np.diff(first, append=len(tokens)))
        return mixed(np.add.reduceat(tokens * powers()[place & 0xFFFF], first))

    breaks = np.flatnonzero(codes == 10)
    number = np.searchsorted(breaks, start)
    first = np.flatnonzero(np.diff(number, prepend=-1))
    line = number[first]
    text = np.searchsorted(starts, start[first], "right") - 1
    begin = np.where(line > 0, breaks[line - 1] + 1, 0) - starts[text]
    end = np.minimum(breaks[line] + 1, starts[text + 1] - 1) - starts[text]
    head = np.flatnonzero((np.diff(line, prepend=-2) > 1) | (np.diff(text, prepend=-1) > 0))
    last = np.append(head[1:], len(line)) - 1
    several = last > head
    return (
        np.concatenate([text, text[head[several]]]),
        np.concatenate([digests(first), digests(first[head])[several]]),
        np.concatenate([begin, begin[head[several]]]),
        np.concatenate([end, end[last[several]]]),
    )


def occurrences(texts: list[str]) -> pd.DataFrame:
    """Every unit of the texts with its characters and words, and whether the same text has it before.

    Where a unit overlaps its first occurrence in the text, only what follows that one counts.
    """
    words = words_of(texts)
    starts = np.searchsorted(words.text, np.arange(len(texts) + 1))
    text, digest, first_char, end_char = lines(texts)
    longest = max(map(len, texts), default=0) + 1
    places = words.text * longest + words.start
    word, end_word = (np.searchsorted(places, text * longest + at) - starts[text] for at in (first_char, end_char))
    run = units(words, len(texts))
    found = pd.DataFrame(
        {
            "text": np.concatenate([text, run[0]]),
            "digest": np.concatenate([digest, run[1]]).view(np.int64),
            "whole": np.arange(len(text) + len(run[0])) < len(text),
            "word": np.concatenate([word, run[2]]),
            "end_word": np.concatenate([end_word, run[2] + UNIT_WORDS]),
            "first_char": np.concatenate([first_char, run[3]]),
            "end_char": np.concatenate([end_char, run[4]]),
        }
    )
    found = found.iloc[np.lexsort((found["first_char"], found["digest"], found["text"]))].reset_index(drop=True)
    again = found.duplicated(["text", "digest"]).to_numpy()
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(found))))
    for start, end in (("word", "end_word"), ("first_char", "end_char")):
        found[start] = np.where(again, np.maximum(found[start], found[end].to_numpy()[first]), found[start])
    return found.assign(again=again)


def units(words: Words, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, digest, first word, first character and end character of every run of words that is a unit."""
    hashes = rolled(words.hash, UNIT_WORDS)
    whole = words.text[: len(hashes)] == words.text[UNIT_WORDS - 1 :] if len(hashes) else np.zeros(0, bool)
    # Between two texts stand SPAN places without a value, so that no span reaches into both.
    place = np.arange(len(hashes)) + (words.text[: len(hashes)] + 1) * SPAN
    spread = np.full(len(hashes) + (texts + 2) * SPAN, np.iinfo(np.uint64).max)
    spread[place[whole]] = hashes[whole]
    least = extreme(spread, np.minimum, SPAN)
    chosen = extreme(np.concatenate([np.zeros(SPAN - 1, np.uint64), least]), np.maximum, SPAN)
    at = np.flatnonzero(whole & (chosen[np.minimum(place, len(chosen) - 1)] == hashes)) if len(hashes) else np.zeros(0, np.int64)
    starts = np.searchsorted(words.text, np.arange(texts))
    return words.text[at], hashes[at], at - starts[words.text[at]], words.start[at], words.end[at + UNIT_WORDS - 1] if len(at) else at


def repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """Lines, paragraphs and passages that stand earlier in the same or another document.

    Args:
        docs: Has ``doc_id`` and ``text``; other columns are ignored. Documents
            rank by ``doc_id``, which names one text.
        least_words: Shortest passage to report that isn't a whole line or
            paragraph. With 20, any repeated passage of 50 words or more is found;
            up to ``SPAN - 1`` words at either end may not be covered.

    Returns:
        ``doc_id, first_char, end_char, n_words, kept_in``: the characters of the
        original text to cut, and a document that keeps the text, which can be
        the same one. Spans of a document don't overlap. Rows without ``doc_id``
        or ``text`` have none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = ["word", "end_word", "first_char", "end_char"]

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            ids = rows["doc_id"].to_numpy()
            for first, texts in batches(rows["text"].tolist()):
                found = occurrences(texts)
                found.insert(0, "doc_id", ids[first + found.pop("text").to_numpy()])
                yield found.astype(dict.fromkeys(numbers, np.int32))

    known = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    fields = f"doc_id {kind}, digest long, whole boolean, {', '.join(f'{n} int' for n in numbers)}, again boolean"
    found = written(docs.sparkSession, known.mapInPandas(cut, fields), "passages")
    first = found.groupBy("digest").agg(F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last"), F.max("again").alias("twice"))
    # Written, so that both sides of the join are shuffled for it alone and Spark can split the units of a very common passage.
    first = written(docs.sparkSession, first.where("kept_in < last or twice").select("digest", "kept_in"), "passages-first")
    copies = found.join(first, "digest").where("doc_id > kept_in or again").drop("digest", "again")

    def joined(rows: DataFrame, keys: list[str], apart: Column) -> DataFrame:
        """Rows that follow each other as one, unless they are ``apart`` from all before."""
        order = Window.partitionBy(*keys).orderBy("first_char", "end_char")
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        ends = rows.withColumn("last_char", F.max("end_char").over(before)).withColumn("last_word", F.max("end_word").over(before))
        parted = ends.withColumn("run", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("run", F.sum("run").over(order))
        spans = [pick(name).alias(name) for pick, name in ((F.min, "word"), (F.max, "end_word"), (F.min, "first_char"), (F.max, "end_char"), (F.min, "kept_in"))]
        return parted.groupBy(*keys, "run").agg(*spans).drop("run")

    touching = F.col("first_char") <= F.col("last_char")
    near = F.col("word") - F.col("last_word") <= SPAN - UNIT_WORDS
    parts = joined(copies.repartition("doc_id"), ["doc_id", "whole"], ~F.when(F.col("whole"), touching).otherwise(near))
    long = parts.where(F.col("whole") | (F.col("end_word") - F.col("word") >= least_words))
    return joined(long, ["doc_id"], ~touching).select(
        "doc_id",
        F.col("first_char").cast("long").alias("first_char"),
        F.col("end_char").cast("long").alias("end_char"),
        (F.col("end_word") - F.col("word")).cast("long").alias("n_words"),
        "kept_in",
    )


def without_repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """``docs`` with all that :func:`repeated_passages` finds cut from ``text``; every row stays.

    A new column ``kept`` has the ``first_char`` and ``end_char`` in the original text of each part that stays.
    """

    @F.pandas_udf("string")
    def parts(text: pd.Series, first: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else "".join(t[a:b] for a, b in zip(x, y, strict=True)) for t, x, y in zip(text, first, end, strict=True)], dtype=object)

    spans = F.sort_array(F.collect_list(F.struct("first_char", "end_char")))
    cuts = repeated_passages(docs, least_words).groupBy("doc_id").agg(spans.alias("_cuts"))
    none = "cast(array() as array<bigint>)"
    first = f"concat(array(0L), coalesce(_cuts.end_char, {none})) as first_char"
    end = f"concat(coalesce(_cuts.first_char, {none}), array(cast(length(text) as bigint))) as end_char"
    bounds = docs.join(cuts, "doc_id", "left").withColumn("_bounds", F.expr(f"struct({first}, {end})"))
    kept = F.expr("filter(transform(_bounds.first_char, (x, i) -> struct(x as first_char, _bounds.end_char[i] as end_char)), x -> x.first_char < x.end_char)")
    found = bounds.withColumn("kept", kept).withColumn("text", parts("text", "kept.first_char", "kept.end_char"))
    return found.select(*docs.columns, "kept")


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Text to cut from documents because it stands earlier in the same or another one."""
    return repeated_passages(read_table(spark, folder, "documents"))
