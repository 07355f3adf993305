"""Climate questions over readings by city and month: normals, anomalies, trends, records and gaps.

Readings are reduced to one row per city and month first, so every window after it holds the months
of one city, however many readings a city has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions import csv_field_count
from isotherm.operators import apply_schema, cast_measure, drop_lines_containing, parse_quoted_fields
from isotherm.plans.typed import LINES_TABLE, readings
from isotherm.schema import COLUMNS, KEYS, MEASURE, READING_SCHEMA


def month_of(name: str = "dt") -> Column:
    """First day of the month of a text column, null when it is not a date YYYY-MM-DD."""
    return F.trunc(F.when(F.col(name).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col(name).try_cast("date")), "month")


def _dated(rows: DataFrame) -> DataFrame:
    """Keys, month and measure; both are null where the date or the reading is missing or not finite."""
    usable = month_of().isNotNull() & (F.abs(MEASURE) < float("inf"))
    return rows.select(*KEYS, F.when(usable, month_of()).alias("month"), F.when(usable, F.col(MEASURE)).alias(MEASURE))


def monthly_values(rows: DataFrame) -> DataFrame:
    """One row per city and month: ``value``, the mean of the month's distinct readings.

    A city also has one row with a null month if any of its rows has no usable date or reading.
    """
    return _dated(rows).distinct().groupBy(*KEYS, "month").agg(F.avg(MEASURE).alias("value"))


def monthly_anomalies(rows: DataFrame) -> DataFrame:
    """``monthly_values`` with ``anomaly``: the value less the city's normal for that month of the year.

    The normal is the mean of the city's values for that month over all years.
    """
    normal = F.avg("value").over(Window.partitionBy(*KEYS, F.month("month")))
    return monthly_values(rows).withColumn("anomaly", F.col("value") - normal)


def country_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean anomaly per country and year, and the number of cities that have a value in it.

    Cities are measured against their own normals, so one that joins or leaves does not bend the curve.
    """
    year = F.year("month").alias("year")
    months = monthly_anomalies(readings(spark, tables_dir)).where("month is not null")
    cities = months.groupBy(*KEYS, year).agg(F.sum("anomaly").alias("total"), F.count("*").alias("n"))
    mean = (F.sum("total") / F.sum("n")).alias("anomaly")
    return cities.groupBy("Country", "year").agg(mean, F.count("*").alias("cities"))


def warming_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of each city's anomalies in degrees per decade; null with fewer than two months."""
    number = F.year("month") * 12 + F.month("month")
    slope = F.regr_slope("anomaly", number.cast("double"))
    trend = F.when(F.count("month") > 1, slope * 120).alias("trend_per_decade")
    return monthly_anomalies(readings(spark, tables_dir)).groupBy(*KEYS).agg(trend, F.count("month").alias("months"))


def heat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month whose highest reading exceeds all earlier ones of its city, with the record it broke."""
    highs = _dated(readings(spark, tables_dir)).where("month is not null").groupBy(*KEYS, "month").agg(F.max(MEASURE).alias(MEASURE))
    earlier = Window.partitionBy(*KEYS).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    records = highs.withColumn("previous_record", F.max(MEASURE).over(earlier))
    return records.where(F.col("previous_record").isNull() | (F.col(MEASURE) > F.col("previous_record")))


def series_gaps(rows: DataFrame) -> DataFrame:
    """Unbroken stretches of months without a reading between a city's first and last month with one.

    ``rows`` are typed readings; those without a date play no part. ``gap_start`` and ``gap_end`` are
    the first days of a gap's first and last month, ``months`` its length.
    """
    present = rows.where(F.col(MEASURE).isNotNull()).select(*KEYS, month_of().alias("month")).where("month is not null").distinct()
    following = F.lead("month").over(Window.partitionBy(*KEYS).orderBy("month"))
    start, end = F.add_months("month", 1), F.add_months("next", -1)
    gaps = present.withColumn("next", following).where(F.col("next") > start)
    months = F.months_between("next", "month").cast("long") - 1
    return gaps.select(*KEYS, start.alias("gap_start"), end.alias("gap_end"), months.alias("months"))


def typed_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw by-city lines (``value``) as typed readings after the columns to ``keep``.

    Header lines and lines whose reading is empty are left out. Any other line with too few fields,
    or with a reading that is not a number, fails the query. Empty fields are empty texts.
    """
    lines = drop_lines_containing(lines, MEASURE)
    fields = parse_quoted_fields(lines.select(*keep, F.col("value").alias("_line"), "value"), COLUMNS, keep=[*keep, "_line"])
    # A line with text in the last field has them all; counting the fields takes longer than parsing them.
    n_fields = F.when(F.col(COLUMNS[-1]).isNotNull(), len(COLUMNS)).otherwise(csv_field_count("_line"))
    fields = fields.where((F.coalesce(MEASURE, F.lit("")) != "") | (n_fields < 2))
    message = F.concat(F.lit(f"Line has fewer than {len(COLUMNS)} fields: '"), "_line", F.lit("'"))
    measure = F.when(n_fields >= len(COLUMNS), F.col(MEASURE)).otherwise(F.raise_error(message))
    texts = {name: F.coalesce(name, F.lit("")) for name in COLUMNS if name != MEASURE}
    return cast_measure(fields.withColumn(MEASURE, measure), MEASURE, on_error="fail").withColumns(texts).select(*keep, *COLUMNS)


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored by-city lines as typed readings, one row per city and date: that of the last line.

    The last line has the greatest file_name, then line_no, then line_id.
    """
    lines = spark.read.parquet(f"{tables_dir.rstrip('/')}/{LINES_TABLE}.parquet")
    at = F.struct("file_name", "line_no", "line_id").alias("at")
    typed = typed_lines(lines.select(at, "value"), keep=["at"])
    return typed.groupBy(*KEYS, "dt").agg(F.max_by(F.struct(*COLUMNS), "at").alias("last")).select("last.*")


def readings_table(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """``latest_readings`` as a typed Parquet table in ``output_path``, where it replaces earlier output."""
    apply_schema(latest_readings(spark, tables_dir), READING_SCHEMA).write.mode("overwrite").parquet(output_path)
    return spark.read.schema(READING_SCHEMA).parquet(output_path)
