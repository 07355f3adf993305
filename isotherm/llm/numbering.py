"""Gapless row numbers over whole tables and within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.tables import shuffle_partitions, stored


def number_within(table: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps within each combination of ``keys``.

    The rows of a key are dealt by the hash of ``order`` into buckets that are numbered on their
    own and shifted by the sizes of the buckets before them, so no task gets a whole large group.
    ``table`` is read twice and should be stored. Keys must not be null.
    """
    buckets = shuffle_partitions(table.sparkSession)
    dealt = table.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(*keys, "_bucket").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col("_size")
    shifts = sizes.select(*keys, "_bucket", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(shifts, [*keys, "_bucket"])
        .withColumn(name, F.col("_place") + F.col("_before"))
        .drop("_bucket", "_place", "_before")
    )


def range_of(number: Column, ends: list[int]) -> Column:
    """Index of the range that holds ``number``, for ranges given by their ascending exclusive ends."""
    return F.size(F.filter(F.array(*[F.lit(end).cast("long") for end in ends]), lambda end: end <= number))


def number_all(table: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps over all rows in ascending ``order``, nulls first.

    Rows that are equal in ``order`` keep the order in which they are stored. They can fill several
    ranges of the sort, so no task gets a whole large group.
    """
    ordered = table.withColumn("_stored", F.monotonically_increasing_id()).orderBy(*order, "_stored").drop("_stored")
    ordered = stored(ordered.withColumn("_range", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id()), "in-order")
    sizes = ordered.groupBy("_range").agg(F.count("*").alias("_size"), F.min("_place").alias("_first"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    shifts = sizes.select("_range", (before - F.col("_first")).alias("_shift"))
    return ordered.join(F.broadcast(shifts), "_range").withColumn(name, F.col("_place") + F.col("_shift")).drop("_range", "_place", "_shift")


def with_own_ids(documents: DataFrame, name: str = "own_id") -> DataFrame:
    """Add ``name``, unique for each row: doc_id where that is unique and never null, else the row's number in order of doc_id.

    Numbered rows are stored, so that every later read finds the same numbers.
    """
    n, different = documents.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if n == different:
        return documents.withColumn(name, F.col("doc_id").cast("long"))
    return stored(number_all(documents, ["doc_id"], name), "own-ids")
