"""Small tables that the tests build."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from made_up import words

SCHEMA = "doc_id long, text string, lang string, source string, score double, bits string"


@pytest.fixture(scope="session")
def table(spark):
    """Documents from texts, or (doc_id, text) pairs, with extra columns whose names operators use themselves."""

    def make(texts, lang="xx"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, None, 9.0, "kept") for i, t in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd():
    """Texts that are missing, blank, without words, one letter, very long, repeated or beyond ASCII."""
    long = words(30_000, 1)
    return [None, "", "  \n\t ", "!?...", "A", long, long, "Straße ÉTÉ ñandú \U0001f33f 漢字", "one two", "one two", (None, "no id"), (None, "no id")]
