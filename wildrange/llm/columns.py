"""Column expressions for the words of a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of ``text`` in order after A-Z are lower-cased; none for NULL.

    A word is a run of ASCII letters and digits and of any characters beyond ASCII.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")
