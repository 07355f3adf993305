"""The four ingestion policies for by-city files, each as a reader of typed readings.

They differ on headers, missing values, quotes and malformed lines:

============  ==================  =============  ===============  ==============
input         strict              lenient        zero-fill        drop-missing
============  ==================  =============  ===============  ==============
header line   skipped             a data row     a data row, 0.0  dropped
empty value   null                null           0.0              row dropped
quoted comma  kept in the field   kept           splits the field kept
bad number    fails the job       null           fails the job    fails the job
short line    fails the job       padded         fails the job    padded
============  ==================  =============  ===============  ==============

Each function takes an input path (a file, a folder or a list) and returns a
DataFrame; nothing runs until an action or a sink consumes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import (
    apply_schema,
    cast_measure,
    drop_lines_containing,
    drop_missing,
    fill_missing_measure,
    parse_quoted_fields,
    split_fields,
    to_records,
)
from isotherm.schema import COLUMNS, MEASURE, READING_SCHEMA, WeatherMeasurement, reading_schema
from isotherm.sources import read_csv_headerless, read_csv_permissive, read_csv_strict, read_lines

Paths = str | Sequence[str]


def strict_readings(spark: SparkSession, path: Paths) -> DataFrame:
    """Typed rows of the strict CSV read: header skipped, malformed lines fail the job."""
    return read_csv_strict(spark, path, READING_SCHEMA)


def permissive_readings(spark: SparkSession, path: Paths) -> DataFrame:
    """Typed rows of the permissive CSV read: header skipped, bad values null, nothing fails."""
    return read_csv_permissive(spark, path, READING_SCHEMA)


def lenient_readings(spark: SparkSession, path: Paths, names: Sequence[str] = COLUMNS) -> DataFrame:
    """Typed rows in which every line is data, headers included; nothing fails.

    Pass ``LENIENT_COLUMNS`` for the names the lenient loader declares.
    """
    return read_csv_headerless(spark, path, reading_schema(names))


def split_readings(spark: SparkSession, path: Paths) -> DataFrame:
    """Seven text fields per line, split at every comma without quote handling; short lines fail."""
    return split_fields(read_lines(spark, path), COLUMNS)


def zero_fill_readings(spark: SparkSession, path: Paths) -> DataFrame:
    """Comma-split rows with the measure as a never-null double.

    Missing or blank readings and header words become 0.0; any other text that
    is not a number fails the job, as does a short line.
    """
    return fill_missing_measure(split_readings(spark, path), MEASURE, MEASURE, 0.0)


def zero_fill_records(spark: SparkSession, path: Paths) -> DataFrame:
    """Zero-fill rows shaped as ``WeatherMeasurement`` records (alphabetical camel-case columns)."""
    return to_records(zero_fill_readings(spark, path), WeatherMeasurement)


def quoted_lines(spark: SparkSession, path: Paths) -> DataFrame:
    """Seven text fields per line under CSV quoting, headers included; nothing is cast."""
    return parse_quoted_fields(read_lines(spark, path), COLUMNS)


def present_readings(spark: SparkSession, path: Paths) -> DataFrame:
    """Quote-parsed text rows without header lines (by content) and without empty measures."""
    lines = drop_lines_containing(read_lines(spark, path), MEASURE)
    return drop_missing(parse_quoted_fields(lines, COLUMNS), MEASURE)


def drop_missing_readings(spark: SparkSession, path: Paths) -> DataFrame:
    """``present_readings`` under the declared schema; a measure that is not a number fails the job."""
    return apply_schema(cast_measure(present_readings(spark, path), MEASURE, on_error="fail"), READING_SCHEMA)
