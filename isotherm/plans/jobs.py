"""End-to-end jobs over folders of by-city CSV files: read under a policy, aggregate, write.

``*_maxima`` and ``*_means`` functions build the per-key result lazily. The
job functions also write it to a sink, refusing an existing output folder
unless the job is defined to replace it, and return the result with flat,
plainly named columns (``max_AverageTemperature`` rather than the sink's
``max(AverageTemperature)``). Every aggregation is a partial aggregate per
task followed by one shuffle of one row per key and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.functions import measure_or_default, parse_double_or_fail, parse_double_or_null, split_literal
from isotherm.operators import (
    check_lines,
    differing,
    group_avg,
    group_max,
    group_max_nested,
    group_rows,
    group_rows_chunked,
    preview,
    side_by_side,
)
from isotherm.operators.validate import line_accepted
from isotherm.plans import policies
from isotherm.schema import COLUMNS, KEYS, LENIENT_COLUMNS, LENIENT_KEYS, MEASURE, READING_SCHEMA, TEXT_SCHEMA, to_ddl
from isotherm.sinks import read_csv_output, read_json_output, write_csv, write_csv_tuples, write_once, write_json
from isotherm.sources import CSV_QUOTING, read_csv_checked, read_lines, read_positioned_lines
from isotherm.sources.csv import MAX_FIELDS
from isotherm.sources.text import number_selected_lines

Paths = str | Sequence[str]

MAX_NAME = f"max({MEASURE})"
MAX_COLUMN = f"max_{MEASURE}"
AVG_COLUMN = f"avg_{MEASURE}"
RECORD_MEASURE = "averageTemperature"
RECORD_KEYS = ("city", "country")

_QUOTED_OPTIONS = {"sep": CSV_QUOTING["sep"], "quote": CSV_QUOTING["quote"], "escape": CSV_QUOTING["escape"], "mode": "PERMISSIVE", **MAX_FIELDS}

# Parts the tuple-field CSV output is spread over.
TUPLE_OUTPUT_PARTS = 5


def _flat_result_schema(keys: Sequence[str], value: str) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType(), True) for k in keys] + [T.StructField(value, T.DoubleType(), True)])


def _write_and_read_json(
    spark: SparkSession,
    result: DataFrame,
    path: str,
    keys: Sequence[str] = KEYS,
    field: str = MAX_NAME,
    column: str = MAX_COLUMN,
    overwrite: bool = False,
) -> DataFrame:
    """Write ``result`` as JSON lines, then read it back with ``field`` renamed to ``column``."""
    write_json(result, path, overwrite=overwrite)
    back = read_json_output(spark, path, _flat_result_schema(keys, field))
    return back.withColumnRenamed(field, column)


def _write_and_read_csv(spark: SparkSession, result: DataFrame, path: str) -> DataFrame:
    write_csv(result, path, header=False)
    return read_csv_output(spark, path, _flat_result_schema(KEYS, MAX_COLUMN))


# Per-key results, built lazily.


def strict_maxima(spark: SparkSession, path: Paths) -> DataFrame:
    """Highest reading per (City, Country) over a strict read; all-null groups give null."""
    return group_max(policies.strict_readings(spark, path), KEYS, MEASURE)


def permissive_maxima(spark: SparkSession, path: Paths) -> DataFrame:
    """Highest non-null reading per (City, Country) over a permissive read."""
    return group_max(policies.permissive_readings(spark, path), KEYS, MEASURE)


def lenient_maxima(spark: SparkSession, path: Paths) -> DataFrame:
    """Highest reading per key over a lenient read, the key as a ``group`` struct.

    Each file's header line adds the group ('City', 'Country') with null.
    """
    return group_max_nested(policies.lenient_readings(spark, path), KEYS, MEASURE, MAX_COLUMN)


def zero_fill_maxima(spark: SparkSession, path: Paths) -> DataFrame:
    """Highest zero-filled measure per comma-split (City, Country); never null."""
    return group_max(policies.zero_fill_readings(spark, path), KEYS, MEASURE)


def drop_missing_maxima(spark: SparkSession, path: Paths) -> DataFrame:
    """Highest reading per key after dropping header lines and lines without a reading."""
    return group_max(policies.drop_missing_readings(spark, path), KEYS, MEASURE)


def zero_fill_record_maxima(spark: SparkSession, path: Paths) -> DataFrame:
    """Zero-fill maximum over records: ``city``, ``country``, ``max(averageTemperature)``."""
    return group_max(policies.zero_fill_records(spark, path), RECORD_KEYS, RECORD_MEASURE)


def zero_fill_means(spark: SparkSession, path: Paths) -> DataFrame:
    """Mean zero-filled measure per comma-split key, zeros and repeated lines counted."""
    return group_avg(policies.zero_fill_readings(spark, path), KEYS, MEASURE, AVG_COLUMN)


def strict_means(spark: SparkSession, path: Paths) -> DataFrame:
    """Mean of the non-null readings per key over a strict read; null when there are none."""
    return group_avg(policies.strict_readings(spark, path), KEYS, MEASURE, AVG_COLUMN)


def lenient_groups(spark: SparkSession, path: Paths) -> DataFrame:
    """All lines of each (city, country), read leniently, as the key struct and the bag of rows."""
    return group_rows(policies.lenient_readings(spark, path, LENIENT_COLUMNS), LENIENT_KEYS)


def lenient_groups_chunked(spark: SparkSession, path: Paths, max_rows: int = 1000) -> DataFrame:
    """``lenient_groups`` as bags of at most ``max_rows`` lines, one row per (group, chunk), so no key has to fit in one task."""
    return group_rows_chunked(policies.lenient_readings(spark, path, LENIENT_COLUMNS), LENIENT_KEYS, max_rows)


# Jobs that write a sink.


def max_strict(spark: SparkSession, input_path: Paths, output_path: str) -> DataFrame:
    """Strict read, per-key maximum, JSON lines with the field ``max(AverageTemperature)``."""
    return _write_and_read_json(spark, strict_maxima(spark, input_path), output_path)


def max_strict_csv(spark: SparkSession, input_path: Paths, output_path: str) -> DataFrame:
    """The strict per-key maximum written as headerless CSV."""
    return _write_and_read_csv(spark, strict_maxima(spark, input_path), output_path)


def max_permissive(spark: SparkSession, input_path: Paths, output_path: str) -> DataFrame:
    """Permissive read, per-key maximum, JSON lines."""
    return _write_and_read_json(spark, permissive_maxima(spark, input_path), output_path)


def max_zero_fill(spark: SparkSession, input_path: Paths, output_path: str) -> DataFrame:
    """Comma-split zero-fill read, per-key maximum, JSON lines."""
    return _write_and_read_json(spark, zero_fill_maxima(spark, input_path), output_path)


def max_zero_fill_csv(spark: SparkSession, input_path: Paths, output_path: str) -> DataFrame:
    """The zero-fill per-key maximum written as headerless CSV."""
    return _write_and_read_csv(spark, zero_fill_maxima(spark, input_path), output_path)


def max_drop_missing(spark: SparkSession, input_path: Paths, output_path: str) -> DataFrame:
    """Drop-missing read, per-key maximum, JSON lines; groups without readings are absent."""
    return _write_and_read_json(spark, drop_missing_maxima(spark, input_path), output_path)


def max_records(spark: SparkSession, input_path: Paths, output_path: str) -> DataFrame:
    """Zero-fill maximum over records, JSON lines that replace any earlier output in the folder."""
    result = zero_fill_record_maxima(spark, input_path)
    return _write_and_read_json(
        spark, result, output_path, RECORD_KEYS, f"max({RECORD_MEASURE})", f"max_{RECORD_MEASURE}", overwrite=True
    )


def max_lenient(
    spark: SparkSession, input_path: Paths, output_path: str, result_path: str | None = None, parts: int = TUPLE_OUTPUT_PARTS
) -> DataFrame:
    """Lenient read, per-key maximum, headerless CSV with the key as one ``(City,Country)`` field.

    The output is spread over ``parts`` part files. Returns ``group`` and
    ``max_AverageTemperature``. The written key text cannot always be split
    back, so the per-key result is first written as Parquet to ``result_path``
    (by default ``output_path`` with ``-groups`` added) and returned from there.
    """
    result = write_once(lenient_maxima(spark, input_path), result_path or f"{output_path.rstrip('/')}-groups")
    write_csv_tuples(result, output_path, parts=parts, keys=["group"])
    return result


def rejected_lines(spark: SparkSession, input_path: Paths) -> DataFrame:
    """Lines a strict read rejects, with ``file_path``, ``file_name``, ``line_no`` (0-based) and ``value``.

    A line other than its file's first is rejected unless it has exactly seven
    fields and its measure is empty or a number. Only the rejected lines and
    one count per file split cross a shuffle.
    """
    positioned = read_positioned_lines(spark, input_path)
    candidates = number_selected_lines(positioned, ~line_accepted(F.col("value"), F.lit(False), READING_SCHEMA))
    return candidates.where(F.col("line_no") > 0)


def max_strict_quarantine(spark: SparkSession, input_path: Paths, output_path: str, quarantine_path: str) -> DataFrame:
    """Strict per-key maximum in which rejected lines are set aside instead of failing the job.

    Accepted lines (seven fields, measure empty or a number; not a file's first
    line) feed the maximum, written as JSON lines. Rejected lines are written as
    JSON lines with ``file_path``, ``file_name``, ``line_no`` and ``value`` to
    ``quarantine_path``. Both folders must not exist yet.
    """
    write_json(rejected_lines(spark, input_path), quarantine_path)
    accepted = read_csv_checked(spark, input_path, READING_SCHEMA)
    return _write_and_read_json(spark, group_max(accepted, KEYS, MEASURE), output_path)


# Results without a sink.


def avg_zero_fill(spark: SparkSession, input_path: Paths) -> DataFrame:
    """Mean zero-filled measure per comma-split (City, Country)."""
    return zero_fill_means(spark, input_path)


def avg_strict(spark: SparkSession, input_path: Paths) -> DataFrame:
    """Mean reading per (City, Country) over a strict read."""
    return strict_means(spark, input_path)


def preview_max_zero_fill(spark: SparkSession, input_path: Paths, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the zero-fill per-key maximum."""
    return preview(zero_fill_maxima(spark, input_path).withColumnRenamed(MAX_NAME, MAX_COLUMN), n)


def preview_avg_zero_fill(spark: SparkSession, input_path: Paths, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the zero-fill per-key mean."""
    return preview(zero_fill_means(spark, input_path), n)


def policy_comparison_composed(spark: SparkSession, input_path: Paths) -> DataFrame:
    """``policy_comparison`` built from the four policy jobs, each reading the input on its own."""
    lenient = lenient_maxima(spark, input_path).select("group.City", "group.Country", F.col(MAX_COLUMN).alias(MAX_NAME))
    results = {
        "max_strict": strict_maxima(spark, input_path),
        "max_lenient": lenient,
        "max_zero_fill": zero_fill_maxima(spark, input_path),
        "max_drop_missing": drop_missing_maxima(spark, input_path),
    }
    return side_by_side(results, KEYS, MAX_NAME)


_POLICIES = ("max_strict", "max_lenient", "max_zero_fill", "max_drop_missing")


def _text_policy_rows(spark: SparkSession, input_path: Paths) -> DataFrame:
    """Lenient, zero-fill and drop-missing readings of every line from one scan of the text.

    Each line is split at commas once and parsed as CSV once. When both give
    the same key, which holds for every line without quotes, the line yields a
    single row carrying all three readings; otherwise one row per key. Columns:
    the keys and one reading column per policy, null where the policy does not
    keep the line.
    """
    n = len(COLUMNS)
    lines = read_lines(spark, input_path).select("value", split_literal(F.col("value"), ",", max_fields=n).alias("_raw"))
    short = F.concat(F.lit(f"Line has fewer than {n} fields: '"), F.col("value"), F.lit("'"))
    parsed = F.from_csv(F.col("value"), to_ddl(TEXT_SCHEMA), _QUOTED_OPTIONS)
    both = lines.select(
        "value",
        F.when(F.size("_raw") >= n, F.col("_raw")).otherwise(F.raise_error(short)).alias("_parts"),
        F.inline(F.array(parsed)),
    )
    parts, text_measure = F.col("_parts"), F.col(MEASURE)
    split_city, split_country = parts[3], parts[4]
    zero_fill = measure_or_default(parts[1], MEASURE, 0.0)
    lenient = parse_double_or_null(text_measure)
    kept = ~F.col("value").contains(MEASURE) & text_measure.isNotNull() & (text_measure != "")
    drop_missing = F.when(kept, parse_double_or_fail(text_measure, MEASURE))
    none = F.lit(None).cast("double")

    def reading(city, country, z, le, d):
        return F.struct(
            city.alias("City"),
            country.alias("Country"),
            le.alias("max_lenient"),
            z.alias("max_zero_fill"),
            d.alias("max_drop_missing"),
        )

    same_key = split_city.eqNullSafe(F.col("City")) & split_country.eqNullSafe(F.col("Country"))
    entries = F.when(
        same_key, F.array(reading(F.col("City"), F.col("Country"), zero_fill, lenient, drop_missing))
    ).otherwise(
        F.array(
            reading(split_city, split_country, zero_fill, none, none),
            reading(F.col("City"), F.col("Country"), none, lenient, drop_missing),
        )
    )
    return both.select(F.inline(entries))


def policy_comparison(spark: SparkSession, input_path: Paths) -> DataFrame:
    """Per-key maxima of the strict, lenient, zero-fill and drop-missing policies, side by side.

    The strict policy reads the files with the CSV source; the three others
    come from one scan of the text lines, split and parsed once per line. All
    readings then meet in one grouped aggregation, partial per task. If any
    policy fails on the input, the whole job fails.
    """
    none = F.lit(None).cast("double")
    strict = policies.strict_readings(spark, input_path).select(
        *KEYS,
        F.col(MEASURE).alias("max_strict"),
        none.alias("max_lenient"),
        none.alias("max_zero_fill"),
        none.alias("max_drop_missing"),
    )
    text = _text_policy_rows(spark, input_path).withColumn("max_strict", none)
    stacked = strict.unionByName(text)
    return stacked.groupBy(*KEYS).agg(*[F.max(name).alias(name) for name in _POLICIES])


def policy_disagreements(spark: SparkSession, input_path: Paths) -> DataFrame:
    """Keys whose strict and zero-fill maxima differ, null differing from a number.

    The readings of both policies are stacked and reduced by one grouped
    aggregation (partial per task), so the job shuffles once.
    """
    none = F.lit(None).cast("double")
    strict = policies.strict_readings(spark, input_path).select(
        *KEYS, F.col(MEASURE).alias("max_strict"), none.alias("max_zero_fill")
    )
    zero_fill = policies.zero_fill_readings(spark, input_path).select(
        *KEYS, none.alias("max_strict"), F.col(MEASURE).alias("max_zero_fill")
    )
    both = strict.unionByName(zero_fill).groupBy(*KEYS).agg(
        F.max("max_strict").alias("max_strict"), F.max("max_zero_fill").alias("max_zero_fill")
    )
    return differing(both, "max_strict", "max_zero_fill")


def strict_line_check(lines: DataFrame) -> DataFrame:
    """Per stored line: field count, header flag and strict verdict (see ``check_lines``)."""
    return check_lines(lines, READING_SCHEMA)
