"""Scalar column expressions used by the operators; all run inside the JVM."""

from isotherm.functions.numbers import measure_or_default, parse_double_or_fail, parse_double_or_null, strict_cast
from isotherm.functions.text import (
    comma_count,
    csv_field_count,
    equals_ignore_case,
    is_blank,
    split_literal,
    tuple_text,
)

__all__ = [
    "comma_count",
    "csv_field_count",
    "equals_ignore_case",
    "is_blank",
    "measure_or_default",
    "parse_double_or_fail",
    "parse_double_or_null",
    "split_literal",
    "strict_cast",
    "tuple_text",
]
