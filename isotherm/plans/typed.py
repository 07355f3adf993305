"""Queries over a typed readings table (``city_readings``) and over stored raw-line tables.

Each query takes the folder that holds the Parquet tables. Parquet scans push
the column selection down, so only the key and measure columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions import tuple_text
from isotherm.operators import (
    drop_lines_containing,
    group_avg,
    group_max,
    group_max_nested,
    group_rows,
    group_rows_chunked,
    group_values,
)
from isotherm.plans.jobs import AVG_COLUMN, MAX_COLUMN, TUPLE_OUTPUT_PARTS, strict_line_check
from isotherm.operators.validate import line_accepted
from isotherm.schema import HEADER, KEYS, MEASURE, TEXT_SCHEMA, to_ddl
from isotherm.sinks import write_csv_tuples, write_once

READINGS_TABLE = "city_readings"
LINES_TABLE = "reading_lines"
UPLOADS_TABLE = "bad_lines"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed readings table."""
    return _table(spark, tables_dir, READINGS_TABLE)


def _zero_filled(df: DataFrame) -> DataFrame:
    return df.select(*KEYS, F.coalesce(F.col(MEASURE), F.lit(0.0)).alias(MEASURE))


def max_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest non-null reading per (City, Country); NaN is larger than any number."""
    return group_max(readings(spark, tables_dir), KEYS, MEASURE, MAX_COLUMN)


def avg_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the non-null readings per (City, Country); NaN when one is NaN."""
    return group_avg(readings(spark, tables_dir), KEYS, MEASURE, AVG_COLUMN)


def max_zero_fill_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest reading per key with missing readings counted as 0.0; never null."""
    return group_max(_zero_filled(readings(spark, tables_dir)), KEYS, MEASURE, MAX_COLUMN)


def avg_zero_fill_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reading per key with missing readings counted as 0.0; never null."""
    return group_avg(_zero_filled(readings(spark, tables_dir)), KEYS, MEASURE, AVG_COLUMN)


def max_nested_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest reading per key, the key as one ``group`` struct."""
    return group_max_nested(readings(spark, tables_dir), KEYS, MEASURE, MAX_COLUMN)


def max_lenient_typed_text(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Highest reading per key with the key as a struct and as ``(City,Country)`` text.

    With ``output_path`` the result is also written as headerless CSV, the key
    text as one field, spread over five part files; the per-key result is then
    first written as Parquet beside it, to ``output_path`` with ``-groups``
    added, and returned from there.
    """
    nested = group_max_nested(readings(spark, tables_dir), KEYS, MEASURE, MAX_COLUMN)
    if output_path is not None:
        nested = write_once(nested, f"{output_path.rstrip('/')}-groups")
        write_csv_tuples(nested, output_path, parts=TUPLE_OUTPUT_PARTS, keys=["group"])
    text = tuple_text(*[F.col(f"group.{k}") for k in KEYS])
    return nested.select("group", text.alias("group_text"), MAX_COLUMN)


def reading_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (City, Country): rows, missing and NaN readings, first and last month, and the two maxima.

    Shows where filling missing readings with 0.0 changes a group's maximum:
    ``max_AverageTemperature`` ignores missing readings, ``max_zero_filled``
    counts them as 0.0. One grouped aggregation with partial aggregates.
    """
    measure = F.col(MEASURE)
    return readings(spark, tables_dir).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(measure.isNull()).alias("n_missing"),
        F.count_if(F.isnan(measure)).alias("n_nan"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.max(measure).alias(MAX_COLUMN),
        F.max(F.coalesce(measure, F.lit(0.0))).alias("max_zero_filled"),
    )


def group_rows_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of each (City, Country) as the key struct and the bag of member rows."""
    return group_rows(readings(spark, tables_dir), KEYS)


# Rows per bag of the chunked grouping.
CHUNK_ROWS = 1000


def group_rows_chunked_typed(spark: SparkSession, tables_dir: str, max_rows: int = CHUNK_ROWS) -> DataFrame:
    """The rows of each (City, Country) as bags of at most ``max_rows`` rows, one row per (group, chunk).

    Together the bags of a group hold exactly its rows; a hot key spreads over
    many bags and reducers instead of one row in one task.
    """
    return group_rows_chunked(readings(spark, tables_dir), KEYS, max_rows)


def group_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings of each (City, Country) as the key struct and the bag of its measures."""
    return group_values(readings(spark, tables_dir), KEYS, MEASURE, "measures")


def group_measures_chunked(spark: SparkSession, tables_dir: str, max_rows: int = CHUNK_ROWS) -> DataFrame:
    """The readings of each (City, Country) as bags of at most ``max_rows`` measures, one row per (group, chunk)."""
    bags = group_rows_chunked(readings(spark, tables_dir).select(*KEYS, MEASURE), KEYS, max_rows)
    return bags.select("group", "chunk", F.col(f"rows.{MEASURE}").alias("measures"))


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw lines without those that contain the measure's header word."""
    return drop_lines_containing(_table(spark, tables_dir, LINES_TABLE), MEASURE)


def upload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: lines, accepted and rejected data lines, missing readings and header copies.

    Built on the strict line verdict, so ``n_accepted`` counts the lines a
    quarantining strict read uses and ``n_rejected`` those it sets aside; a
    file's first line is its header and counts in neither. ``n_missing`` counts
    accepted lines without a reading and ``n_header_copies`` later lines equal
    to the header. One grouped aggregation over the stored lines.
    """
    lines = _table(spark, tables_dir, UPLOADS_TABLE)
    value = F.col("value")
    is_header = F.col("line_no") == 0
    verdicts = lines.select(
        "file_name",
        "value",
        is_header.alias("is_header"),
        F.coalesce(line_accepted(value, is_header), F.lit(False)).alias("accepted"),
    )
    text_options = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    measure = F.from_csv(value, to_ddl(TEXT_SCHEMA), text_options)[MEASURE]
    return verdicts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("accepted")).alias("n_accepted"),
        F.count_if(~F.col("is_header") & ~F.col("accepted")).alias("n_rejected"),
        F.count_if(F.col("accepted") & measure.isNull()).alias("n_missing"),
        F.count_if(~F.col("is_header") & (value == HEADER)).alias("n_header_copies"),
    )


def check_uploaded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One strict verdict per stored upload line."""
    return strict_line_check(_table(spark, tables_dir, UPLOADS_TABLE))
