"""Text-to-number expressions with an explicit policy for text that is not a number.

Numbers are read the way the JVM reads a double: surrounding code points up to
U+0020 are ignored. Only decimal numbers count: words such as NaN or Inf, hexadecimal
digits and type letters (``1.5f``) are text that is not a number. The policies do not
depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.functions.text import _col, equals_ignore_case, is_blank


# A character that no decimal number holds.
_NOT_DECIMAL = r"[^0-9eE+.\x00-\x20-]"


def parse_double_or_null(c: Column | str) -> Column:
    """The text as a double, null when it is not a decimal number."""
    text = _col(c)
    return F.when(~text.rlike(_NOT_DECIMAL), text.try_cast("double"))


def parse_double_or_fail(c: Column | str, what: str = "measure") -> Column:
    """The text as a double; null stays null; any other text fails the query."""
    text = _col(c)
    message = F.concat(F.lit(f"Malformed {what}: '"), text, F.lit("'"))
    return F.when(text.isNotNull(), F.coalesce(parse_double_or_null(text), F.raise_error(message)))


def strict_cast(c: Column | str, data_type: T.DataType, what: str = "value") -> Column:
    """Cast to ``data_type``; a non-null value that does not convert fails the query."""
    text = _col(c)
    if isinstance(data_type, T.StringType):
        return text.cast("string")
    message = F.concat(F.lit(f"Cannot cast {what} '"), text.cast("string"), F.lit(f"' to {data_type.simpleString()}"))
    return F.when(text.isNotNull(), F.coalesce(text.try_cast(data_type), F.raise_error(message)))


def measure_or_default(c: Column | str, header_word: str, default: float = 0.0) -> Column:
    """Null text, blank text or the header word in any letter case give ``default``.

    Any other text must be a number, or the query fails. The result is never null.
    """
    text = _col(c)
    missing = text.isNull() | is_blank(text) | equals_ignore_case(text, header_word)
    message = F.concat(F.lit("Malformed measure: '"), text, F.lit("'"))
    # Blank text and the header word never parse as numbers, so the parse can go
    # first and the rarer tests run only on text that is not a number. The last
    # fallback is never reached: it only tells Spark that the column cannot be null.
    return F.coalesce(
        parse_double_or_null(text),
        F.when(missing, F.lit(float(default))),
        F.raise_error(message).cast("double"),
        F.lit(float(default)),
    )
