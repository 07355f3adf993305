"""Explicit partitioning. Aggregations do not need it: Spark shuffles on the keys itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n: int | None = None) -> DataFrame:
    """Hash-partition rows on ``keys``, into ``n`` partitions or the session's default.

    Placing this before an aggregation shuffles every input row instead of one
    partial result per key and task, so the jobs do not use it by default.
    """
    return df.repartition(n, *keys) if n else df.repartition(*keys)


def spread_output(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Hash-partition a result into exactly ``n`` partitions, one output part file each.

    Applied after the aggregation, it moves one row per group.
    """
    return df.repartition(n, *keys)
