"""Typed CSV scans of by-city files under three policies: strict, permissive and headerless.

All of them use Spark's CSV parser, so files are split across tasks and nothing is
inferred from the data. Numbers are read as text first and then by the library's own
rule, so that every policy agrees on what a decimal number is. A path may name one file, a folder (searched
recursively) or a list of either.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.functions import is_blank, parse_double_or_fail, parse_double_or_null, strict_cast
from isotherm.schema import LENIENT_SCHEMA, READING_SCHEMA, text_schema, to_ddl
from isotherm.sources.text import read_lines

# CSV quoting shared by every reader and writer: comma separator, double quotes
# enclose a field, a doubled quote inside one stands for one quote.
CSV_QUOTING = {"sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8"}

# Fields that a line may have before the parser gives up on it. Every parser, one per file split,
# reserves room for all of them, so a much larger number slows reads of many small files.
MAX_FIELDS = {"maxColumns": "65536"}

CORRUPT_COLUMN = "_malformed_line"


def _text_reader(spark: SparkSession, names: Sequence[str], recursive: bool):
    return (
        spark.read.format("csv")
        .schema(text_schema(names))
        .options(**CSV_QUOTING, **MAX_FIELDS)
        .option("nullValue", "")
        .option("recursiveFileLookup", recursive)
    )


def _converted(text: Column, data_type: T.DataType) -> Column:
    return parse_double_or_null(text) if isinstance(data_type, T.DoubleType) else text.try_cast(data_type)


def typed_or_fail(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns with the types of ``schema``; a value that does not convert fails the query."""

    def converted(field: T.StructField) -> Column:
        text = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            return parse_double_or_fail(text, field.name)
        return strict_cast(text, field.dataType, field.name)

    return rows.select(*[converted(f).alias(f.name) for f in schema.fields])


def typed_or_null(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns with the types of ``schema``; a value that does not convert is null."""
    return rows.select(*[_converted(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def converts(row: DataFrame | Column, schema: T.StructType) -> Column:
    """Whether every field of a row of texts is null or converts to its type in ``schema``."""
    numbers = [f.name for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    checks = [row[name].isNull() | _converted(row[name], schema[name].dataType).isNotNull() for name in numbers]
    return reduce(Column.__and__, checks, F.lit(True))


def parse_csv_text(
    lines: DataFrame, names: Sequence[str], sep: str = ",", col: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """Each text line, blank ones included, as text columns after those to ``keep``; missing and empty fields are null."""
    options = {**MAX_FIELDS, "sep": sep, "quote": CSV_QUOTING["quote"], "escape": CSV_QUOTING["escape"], "mode": "PERMISSIVE"}
    parsed = F.from_csv(F.col(col), to_ddl(text_schema(names)), options)
    # The parsed row leaves through a generator: a later filter on its fields
    # then stays above the parse instead of being rewritten to parse the line again.
    return lines.select(*keep, F.inline(F.array(parsed)))


def _paths(path: str | Sequence[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def read_csv_strict(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType = READING_SCHEMA, recursive: bool = True
) -> DataFrame:
    """Typed scan that skips each file's first line and fails on any malformed line.

    An empty field is null. A line whose field count differs from the schema, or
    whose numeric field does not parse, aborts the query. Column pruning is
    turned off for the parser, so a ragged line fails even when its extra or
    missing fields are never read.
    """
    reader = _text_reader(spark, schema.names, recursive).option("header", True).option("mode", "FAILFAST")
    return typed_or_fail(reader.option("columnPruning", False).load(_paths(path)), schema)


def read_csv_permissive(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType = READING_SCHEMA, recursive: bool = True
) -> DataFrame:
    """Typed scan that skips each file's first line with text and never fails.

    Missing trailing fields and empty fields are null, extra fields are ignored,
    and a field that does not convert becomes null while the rest of its line is kept.
    Spark's CSV source leaves blank lines out, so they come from a scan of the text.
    """
    reader = _text_reader(spark, schema.names, recursive).option("header", True).option("mode", "PERMISSIVE")
    blank = read_lines(spark, path, recursive).where(is_blank("value"))
    return typed_or_null(reader.load(_paths(path)).unionByName(parse_csv_text(blank, schema.names)), schema)


def read_csv_headerless(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType = LENIENT_SCHEMA, recursive: bool = True
) -> DataFrame:
    """Quote-aware typed scan in which every line, header included, is data.

    Bad numbers become null, short lines are padded with nulls and extra fields
    are ignored; nothing fails. A blank line is a row of nulls.
    """
    lines = spark.read.option("recursiveFileLookup", recursive).text(_paths(path))
    return typed_or_null(parse_csv_text(lines, schema.names), schema)


def read_csv_checked(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType = READING_SCHEMA, recursive: bool = True
) -> DataFrame:
    """Strict typed scan that keeps the lines a strict read accepts and drops the others.

    Each file's first line is skipped. A line is accepted when it has exactly as
    many fields as the schema and every field converts; rejected lines are left
    out instead of failing the query (see ``isotherm.operators.validate`` to
    find and keep them).
    """
    rows = (
        _text_reader(spark, [*schema.names, CORRUPT_COLUMN], recursive)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("columnPruning", False)
        .load(_paths(path))
    )
    return typed_or_null(rows.where(F.col(CORRUPT_COLUMN).isNull() & converts(rows, schema)), schema)
