"""Grouped aggregates over a composite key.

Every aggregate accepts ``partitions``: when given, the result (one row per
key) is hash-spread on the keys into exactly that many partitions, which sets
the number of part files a sink writes. This moves one row per group, after
the aggregation, never the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _spread(df: DataFrame, partitions: int | None, cols: Sequence[str]) -> DataFrame:
    return df.repartition(partitions, *cols) if partitions else df


def group_max(
    df: DataFrame, keys: Sequence[str], measure: str, alias: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Largest ``measure`` per key, keys as flat columns.

    Nulls are ignored, an all-null group gives null and NaN is larger than any
    number. Spark computes a partial maximum per task before the shuffle, so a
    key holding a large share of the rows costs one row per task, not a hot
    partition. The column is named ``max(<measure>)`` unless ``alias`` is given.
    """
    result = df.groupBy(*keys).agg(F.max(measure).alias(alias or f"max({measure})"))
    return _spread(result, partitions, keys)


def group_avg(
    df: DataFrame, keys: Sequence[str], measure: str, alias: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Arithmetic mean of the non-null ``measure`` values per key; null when there are none.

    Partial sums and counts are combined per task before the shuffle.
    """
    result = df.groupBy(*keys).agg(F.avg(measure).alias(alias or f"avg({measure})"))
    return _spread(result, partitions, keys)


def group_max_nested(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    alias: str | None = None,
    group: str = "group",
    partitions: int | None = None,
) -> DataFrame:
    """The per-key maximum with the key returned as one struct column.

    Computed as a plain grouped maximum on flat keys, not by collecting groups.
    """
    name = alias or f"max({measure})"
    flat = group_max(df, keys, measure, name, partitions)
    return flat.select(F.struct(*[F.col(k) for k in keys]).alias(group), F.col(name))


def group_rows(
    df: DataFrame, keys: Sequence[str], group: str = "group", rows: str = "rows", partitions: int | None = None
) -> DataFrame:
    """One row per key: the key as a struct and the bag of all member rows, duplicates kept.

    The bag's element order is undefined. Each group becomes a single row, so
    the largest group must fit in one task; prefer ``group_max`` and friends
    when only an aggregate of the bag is wanted.
    """
    member = F.struct(*[F.col(c) for c in df.columns])
    bags = df.groupBy(*keys).agg(F.collect_list(member).alias(rows))
    return _spread(bags, partitions, keys).select(F.struct(*[F.col(k) for k in keys]).alias(group), F.col(rows))


def group_rows_chunked(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    group: str = "group",
    chunk: str = "chunk",
    rows: str = "rows",
) -> DataFrame:
    """Bags of member rows per key, split into chunks of at most ``max_rows`` rows each.

    The scalable form of ``group_rows`` for keys too large for one task: the
    bags of one key, taken together, hold exactly its member rows. A chunk is a
    run of ``max_rows`` rows of one input task in key order, so chunks are formed
    where the rows already are, full whatever order they come in, a hot key spreads over many reducers, and a
    retried task forms the same chunks again. ``chunk`` identifies the bag
    within its key; its values are not consecutive.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    member = F.struct(*[F.col(c) for c in df.columns])
    df = df.sortWithinPartitions(*keys)
    run = F.floor(F.monotonically_increasing_id() / F.lit(max_rows)).cast("long")
    tagged = df.select(*[F.col(k) for k in keys], run.alias("_chunk"), member.alias("_member"))
    return tagged.groupBy(*keys, "_chunk").agg(F.collect_list("_member").alias(rows)).select(
        F.struct(*[F.col(k) for k in keys]).alias(group), F.col("_chunk").alias(chunk), F.col(rows)
    )


def group_values(
    df: DataFrame, keys: Sequence[str], col: str, name: str = "values", group: str = "group", partitions: int | None = None
) -> DataFrame:
    """One row per key: the key as a struct and the bag of one column's values, nulls kept."""
    # Values are boxed in a struct while collected, so null values are kept too.
    boxed = df.groupBy(*keys).agg(F.collect_list(F.struct(F.col(col).alias("v"))).alias("_boxed"))
    return _spread(boxed, partitions, keys).select(
        F.struct(*[F.col(k) for k in keys]).alias(group),
        F.transform("_boxed", lambda s: s["v"]).alias(name),
    )


def bag_max(grouped: DataFrame, rows: str, field: str, alias: str | None = None, group: str = "group") -> DataFrame:
    """Largest ``field`` of each row's bag, for input that is already grouped into bags.

    Nulls are ignored; an empty or all-null bag gives null. For flat input use
    ``group_max_nested``, which never builds the bags.
    """
    return grouped.select(F.col(group), F.array_max(F.col(f"{rows}.{field}")).alias(alias or f"max({field})"))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows of a result, in no defined order."""
    return df.limit(n)
