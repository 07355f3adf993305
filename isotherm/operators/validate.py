"""Line-level validation against the strict rules, to keep bad lines instead of failing on them.

A strict reader accepts a data line when it has exactly seven fields under CSV
quoting and its measure is empty or a number; a file's first line is its header.
The same verdict is computed here per line, with Spark's CSV parser, so that
rejected lines can be reported or set aside while the accepted ones are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.functions import csv_field_count
from isotherm.functions.text import comma_count
from isotherm.schema import READING_SCHEMA, text_schema, to_ddl
from isotherm.sources.csv import CORRUPT_COLUMN, CSV_QUOTING, MAX_FIELDS, converts


# A measure that every number parser accepts: optional minus, digits, optional decimals.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def strict_parse_ok(value: Column, schema: T.StructType = READING_SCHEMA) -> Column:
    """True when Spark's CSV parser finds the right number of fields in the line and every field converts.

    The checked CSV read judges by the same parser and conversions. Lines without
    quotes whose one numeric field is empty or a plain decimal are accepted without
    running the parser, which gives the same verdict for them.
    """
    ddl = to_ddl(text_schema([*schema.names, CORRUPT_COLUMN]))
    options = {
        **MAX_FIELDS,
        "sep": CSV_QUOTING["sep"],
        "quote": CSV_QUOTING["quote"],
        "escape": CSV_QUOTING["escape"],
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    }
    row = F.from_csv(value, ddl, options)
    parsed_ok = (value != "") & row[CORRUPT_COLUMN].isNull() & converts(row, schema)
    numeric = [i for i, f in enumerate(schema.fields) if not isinstance(f.dataType, T.StringType)]
    if len(numeric) != 1:
        return parsed_ok
    position = numeric[0]
    field = F.substring_index(F.substring_index(value, ",", position + 1), ",", -1)
    simple = (
        ~value.contains('"')
        & (comma_count(value) == len(schema.fields) - 1)
        & ((field == "") | field.rlike(PLAIN_DECIMAL))
    )
    return F.when(simple, F.lit(True)).otherwise(parsed_ok)


def line_accepted(value: Column, is_header: Column, schema: T.StructType = READING_SCHEMA) -> Column:
    """Verdict of the strict rules for a line that is not its file's header."""
    return ~is_header & strict_parse_ok(value, schema)


def check_lines(lines: DataFrame, schema: T.StructType = READING_SCHEMA) -> DataFrame:
    """One verdict per stored line: field count, whether it is the header, whether it is accepted.

    ``lines`` holds ``line_id``, ``file_name``, ``line_no`` and ``value``; line 0
    of each file is its header. The result keeps the identifying columns and
    adds ``field_count``, ``is_header`` and ``accepted``.
    """
    counted = lines.select(
        "line_id",
        "file_name",
        "line_no",
        "value",
        csv_field_count(F.col("value")).alias("field_count"),
        (F.col("line_no") == 0).alias("is_header"),
    )
    accepted = line_accepted(F.col("value"), F.col("is_header"), schema)
    return counted.select(
        "line_id",
        "file_name",
        "line_no",
        "field_count",
        "is_header",
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
    )
