"""Streaming jobs: per-key maxima kept current while by-city files keep arriving.

Files are picked up by Spark's file stream source, whose checkpoint records
which files each micro-batch read, so after a stop a restart reads every file
exactly once. Results go to a ``MaxTable``, which commits one snapshot per
micro-batch and absorbs a replayed batch, so the table is never half-updated.

Two shapes are offered:

- ``upsert_batches``: a stateless stream in which each micro-batch is reduced
  to per-key maxima and merged into the table, the table itself holding the
  running result. The jobs below use it: the merge is an ordinary batch
  aggregation, so adaptive execution sizes its shuffle, and no second copy of
  the per-key state is kept.
- ``keep_max_current``: a stateful streaming aggregation (one state row per
  key in the state store) whose changed rows are upserted each trigger; useful
  when the running maxima also feed a sink that cannot merge. Its state is
  split into ``spark.sql.shuffle.partitions`` parts fixed at the first start.

``max_strict_quarantine_stream`` also numbers each micro-batch's rejected lines per
file and writes them once per batch through a ``BatchLog``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from isotherm.operators import fill_missing_measure, group_max, parse_quoted_fields, split_fields
from isotherm.operators.validate import line_accepted
from isotherm.schema import COLUMNS, KEYS, MEASURE, READING_SCHEMA, TEXT_SCHEMA
from isotherm.sinks import BatchLog, MaxTable
from isotherm.sources.csv import CSV_QUOTING, MAX_FIELDS, typed_or_fail, typed_or_null
from isotherm.sources.text import number_selected_lines, with_position

MAX_COLUMN = f"max_{MEASURE}"
# Files count however old they are: a hundred years. The stream keeps the name of every file it has
# seen in the driver's memory and its checkpoint, some hundred bytes each.
MAX_FILE_AGE = "36500d"


def strict_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming strict CSV read of arriving files: each file's header skipped, malformed lines fail."""
    reader = (
        spark.readStream.format("csv")
        .schema(TEXT_SCHEMA)
        .options(**CSV_QUOTING, **MAX_FIELDS)
        .option("nullValue", "")
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("columnPruning", False)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return typed_or_fail(reader.load(path), READING_SCHEMA)


def zero_fill_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming comma-split zero-fill read of arriving files; short lines and bad numbers fail."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", True).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return fill_missing_measure(split_fields(reader.load(path), COLUMNS), MEASURE, MEASURE, 0.0)


def keep_max_current(
    readings: DataFrame,
    table: MaxTable,
    checkpoint_path: str,
    keys: Sequence[str] = KEYS,
    measure: str = MEASURE,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a streaming per-key maximum whose updated rows are upserted into ``table`` each trigger.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running until stopped.
    """
    maxima = group_max(readings, keys, measure, table.value)
    writer = (
        maxima.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: table.upsert(batch))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def upsert_batches(
    readings: DataFrame,
    table: MaxTable,
    checkpoint_path: str,
    keys: Sequence[str] = KEYS,
    measure: str = MEASURE,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stateless stream that merges each micro-batch's per-key maxima into ``table``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(group_max(batch, keys, measure, table.value))

    writer = readings.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _run(query: StreamingQuery, table: MaxTable) -> DataFrame:
    query.awaitTermination()
    return table.read()


def max_strict_stream(
    spark: SparkSession, input_path: str, table_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process the arrived files into the strict per-key maximum table and return its rows."""
    table = MaxTable(spark, table_path, KEYS, MAX_COLUMN)
    stream = strict_file_stream(spark, input_path, max_files_per_trigger)
    return _run(upsert_batches(stream, table, checkpoint_path), table)


def max_zero_fill_stream(
    spark: SparkSession, input_path: str, table_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process the arrived files into the zero-fill per-key maximum table and return its rows."""
    table = MaxTable(spark, table_path, KEYS, MAX_COLUMN)
    stream = zero_fill_line_stream(spark, input_path, max_files_per_trigger)
    return _run(upsert_batches(stream, table, checkpoint_path), table)


def max_merge_upsert(
    spark: SparkSession, input_path: str, table_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge newly arrived files, batch by batch, into the keyed strict-maximum table.

    A malformed line fails its batch, which leaves the table as it was.
    """
    table = MaxTable(spark, table_path, KEYS, MAX_COLUMN)
    stream = strict_file_stream(spark, input_path, max_files_per_trigger)
    return _run(upsert_batches(stream, table, checkpoint_path), table)


REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)


def positioned_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming text lines of arriving files with their file and file-split offset."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", True).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_position(reader.load(path))


def max_strict_quarantine_stream(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Strict per-key maximum over arriving files, rejected lines set aside instead of stopping the stream.

    Each micro-batch merges the per-key maximum of the accepted lines (seven fields with
    an empty or numeric measure) into the keyed table and writes the rejected ones, with
    their line numbers, to ``quarantine_path`` once per batch. A file's first line is its
    header and counts in neither. A replayed batch skips its committed
    quarantine output and merges to the same table. Returns the table's rows;
    ``BatchLog(spark, quarantine_path).read(REJECTED_SCHEMA)`` gives the set-aside lines.
    """
    table = MaxTable(spark, table_path, KEYS, MAX_COLUMN)
    quarantine = BatchLog(spark, quarantine_path)

    accepted = line_accepted(F.col("value"), F.lit(False), READING_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        positioned = batch.withColumn("seq", F.monotonically_increasing_id())
        rejected = number_selected_lines(positioned, ~accepted).where("line_no > 0")
        quarantine.write(rejected, batch_id, checkpoint_path)
        used = positioned.where(accepted)
        first_lines = positioned.where("block_start = 0").groupBy("file_path").agg(F.min("seq").alias("seq"), F.min_by("value", "seq").alias("value"))
        without_header = first_lines.where(accepted).select("file_path", "seq")
        if not without_header.isEmpty():
            used = used.join(without_header, ["file_path", "seq"], "left_anti")
        readings = typed_or_null(parse_quoted_fields(used, COLUMNS), READING_SCHEMA)
        table.upsert(group_max(readings, KEYS, MEASURE, table.value))

    stream = positioned_line_stream(spark, input_path, max_files_per_trigger)
    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    return _run(query, table)
