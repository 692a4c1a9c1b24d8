"""Text column expressions used when cleaning names and coordinates.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern that splits a garden plant name into species and variant. The dots
# are deliberately left unescaped: each matches any character, as in the
# garden collection lists (" var" + any char + " ", etc.).
NAME_SPLIT_PATTERN = " var. | cv.| subsp.|[']|[(]"

# Trailing white space stripped from names: space, tab, carriage return, line feed.
_TRAILING_WS = r"[ \t\r\n]+$"

# A coordinate written as an optionally signed decimal number with a dot.
_DOT_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def rtrim_ws(c: Column | str) -> Column:
    """Strip trailing space, tab, CR and LF (``F.rtrim`` strips spaces only)."""
    return F.regexp_replace(_col(c), _TRAILING_WS, "")


def blank_to_null(c: Column | str) -> Column:
    """NULL for empty or white-space-only text, the text unchanged otherwise."""
    col = _col(c)
    return F.when(F.trim(col, F.lit(" \t\r\n")) != "", col)


def is_blank(c: Column | str) -> Column:
    """True when text is NULL, empty or only white space."""
    col = _col(c)
    return col.isNull() | (F.trim(col, F.lit(" \t\r\n")) == "")


def na_text(c: Column | str) -> Column:
    """The text itself, or the literal ``NA`` when NULL."""
    return F.coalesce(_col(c).cast("string"), F.lit("NA"))


def binomial(genus: Column | str, epithet: Column | str) -> Column:
    """'Genus epithet' with a NULL part written NA, then right-trimmed."""
    return rtrim_ws(F.concat_ws(" ", na_text(genus), na_text(epithet)))


def coordinate_text_ok(c: Column | str) -> Column:
    """True when trimmed text is a dot-decimal number (NULL input gives False)."""
    return F.coalesce(F.trim(_col(c)).rlike(_DOT_DECIMAL), F.lit(False))


def parse_coordinate(c: Column | str) -> Column:
    """Double from coordinate text as gardens write it; anything else is NULL."""
    trimmed = F.trim(_col(c))
    return F.when(coordinate_text_ok(c), trimmed.try_cast("double"))


def coordinate_text_bad(c: Column | str) -> Column:
    """Text that, trimmed, is neither empty, 'NA' nor a dot-decimal number."""
    trimmed = F.trim(_col(c))
    return _col(c).isNotNull() & (trimmed != "") & (trimmed != "NA") & ~coordinate_text_ok(c)


def split_name(raw: Column | str, pattern: str = NAME_SPLIT_PATTERN) -> tuple[Column, Column]:
    """(species, variant) from a raw garden name.

    '[' becomes '(' first; the name is split once at the first match of
    ``pattern``; species is the part before it, right-trimmed, and variant the
    part after it untouched, or '' when nothing matches.
    """
    cleaned = F.replace(_col(raw), F.lit("["), F.lit("("))
    # DOTALL, so a dot also matches line breaks: every dot matches any character.
    parts = F.split(cleaned, "(?s)" + pattern, 2)
    species = rtrim_ws(F.get(parts, 0))
    variant = F.coalesce(F.get(parts, 1), F.lit(""))
    return species, variant


def percent_text(share: Column | str) -> Column:
    """A proportion as percent text with one decimal, e.g. 0.3 -> '30.0%'."""
    return F.format_string("%.1f%%", F.round(_col(share) * 100, 1))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
