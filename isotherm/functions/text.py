"""String expressions: blank tests, literal splitting, CSV field counting, tuple rendering."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as surrounding whitespace: every code point up to U+0020,
# the set a JVM string trim removes (spaces, tabs and control characters).
BLANK_PATTERN = r"^[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or holds only code points up to U+0020; null stays null."""
    return _col(c).rlike(BLANK_PATTERN)


def equals_ignore_case(c: Column | str, word: str) -> Column:
    """Whole-text equality with ``word``, ignoring letter case, nothing trimmed."""
    return F.lower(_col(c)) == F.lit(word.lower())


def split_literal(c: Column | str, sep: str = ",", max_fields: int | None = None) -> Column:
    """Split at every occurrence of a literal separator, quotes being ordinary characters.

    Trailing empty fields are dropped, as a JVM ``String.split`` does. With
    ``max_fields`` the array holds at most ``max_fields + 1`` elements, the last
    one carrying the unsplit rest, which is enough to tell a short line from a
    long one while sparing the work of splitting fields nobody reads.
    """
    quoted = re.escape(sep)
    text = _col(c)
    # Only lines that end with the separator pay for the regular expression.
    stripped = F.when(text.endswith(sep), F.regexp_replace(text, f"(?:{quoted})+\\z", "")).otherwise(text)
    limit = -1 if max_fields is None else max_fields + 1
    return F.split(stripped, quoted, limit)


# A field that opens with a double quote runs to its closing quote (doubled quotes standing
# for one) and on to the next separator, or to the end of the line if nothing closes it.
_QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+(?:"[^,]*|\z)'


def csv_field_count(c: Column | str) -> Column:
    """Number of comma-separated fields under CSV quoting, empty ones included.

    Quoted fields are collapsed first, so separators inside them do not count. The
    count is the one that Spark's CSV parser finds, text after a closing quote included.
    An empty text gives 0; null stays null.
    """
    text = _col(c)
    # Most lines hold no quote at all: their fields are the separators plus one.
    plain = comma_count(text) + 1
    quoted = F.size(F.split(F.regexp_replace(text, _QUOTED_FIELD, "$1"), ",", -1))
    count = F.when(text.contains('"'), quoted).otherwise(plain)
    return (count - (text == "").cast("int")).cast("int")


def comma_count(c: Column | str) -> Column:
    """Number of commas in the text, quoted or not."""
    text = _col(c)
    return F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))


def tuple_text(*cols: Column | str) -> Column:
    """Render members as ``(a,b,...)``; a null member becomes empty text."""
    members = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *members), F.lit(")"))
