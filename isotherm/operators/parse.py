"""Row-shaping operators: split or parse raw lines, filter them, type them, shape records."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.functions import measure_or_default, parse_double_or_fail, parse_double_or_null, split_literal, strict_cast
from isotherm.schema import COLUMNS, MEASURE, WeatherMeasurement, record_schema
from isotherm.sources.csv import parse_csv_text


def split_fields(lines: DataFrame, names: Sequence[str] = COLUMNS, sep: str = ",", col: str = "value") -> DataFrame:
    """Split each line at every literal separator into string columns, ignoring quotes.

    Trailing empty fields are dropped and fields beyond ``len(names)`` ignored.
    A line left with fewer fields than ``names`` fails the query. Empty fields
    are empty strings; quotes, spaces and case are kept.
    """
    n = len(names)
    raw = lines.select(F.col(col).alias("_line"), split_literal(F.col(col), sep, max_fields=n).alias("_raw"))
    message = F.concat(F.lit(f"Line has fewer than {n} fields: '"), F.col("_line"), F.lit("'"))
    parts = F.when(F.size("_raw") >= n, F.col("_raw")).otherwise(F.raise_error(message))
    return raw.select(parts.alias("_parts")).select(*[F.col("_parts")[i].alias(name) for i, name in enumerate(names)])


def parse_quoted_fields(
    lines: DataFrame, names: Sequence[str] = COLUMNS, sep: str = ",", col: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each line as CSV into string columns; nothing is cast and nothing fails.

    Missing trailing fields and empty fields are null; extra fields are ignored.
    Columns of ``lines`` named in ``keep`` come first.
    """
    return parse_csv_text(lines, names, sep, col, keep)


def drop_lines_containing(lines: DataFrame, token: str, col: str = "value") -> DataFrame:
    """Drop every line that contains ``token`` anywhere, case-sensitive; other columns unchanged."""
    return lines.where(~F.col(col).contains(token))


def drop_missing(df: DataFrame, col: str = MEASURE) -> DataFrame:
    """Drop rows whose text in ``col`` is null or empty; text of only spaces is kept."""
    c = F.col(col)
    return df.where(c.isNotNull() & (c != ""))


def cast_measure(df: DataFrame, col: str = MEASURE, on_error: str = "fail") -> DataFrame:
    """Turn the text measure into a double; bad text fails the query or, with ``on_error='null'``, is null."""
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    value = parse_double_or_fail(F.col(col), col) if on_error == "fail" else parse_double_or_null(F.col(col))
    return df.withColumn(col, value)


def fill_missing_measure(df: DataFrame, col: str = MEASURE, header_word: str = MEASURE, default: float = 0.0) -> DataFrame:
    """Measure as a never-null double: null, blank or header-word text give ``default``.

    Any other text must be a number, or the query fails.
    """
    return df.withColumn(col, measure_or_default(F.col(col), header_word, default))


def apply_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give positional columns the schema's names and types; a value that does not convert fails."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    renamed = df.toDF(*schema.names)
    return renamed.select(
        *[
            (
                F.col(f.name)
                if renamed.schema[f.name].dataType == f.dataType
                else strict_cast(F.col(f.name), f.dataType, f.name)
            ).alias(f.name)
            for f in schema.fields
        ]
    )


def to_records(df: DataFrame, record_type: type = WeatherMeasurement) -> DataFrame:
    """Shape rows to a record class: alphabetical lower camel-case columns of the record's types.

    Source columns match record properties by name, ignoring case. A
    non-nullable property takes its default where the source is null, as a
    primitive field does.
    """
    schema = record_schema(record_type)
    by_name = {c.lower(): c for c in df.columns}
    defaults = {f.name: f.default for f in dataclasses.fields(record_type)}
    cols = []
    for f in schema.fields:
        source = by_name.get(f.name.lower())
        if source is None:
            value = F.lit(None).cast(f.dataType)
        elif df.schema[source].dataType == f.dataType:
            value = F.col(source)
        else:
            value = strict_cast(F.col(source), f.dataType, f.name)
        if not f.nullable:
            value = F.coalesce(value, F.lit(defaults[f.name]).cast(f.dataType))
        cols.append(value.alias(f.name))
    return df.select(*cols)


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in that order."""
    return df.select(*cols)
