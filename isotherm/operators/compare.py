"""Side-by-side comparison of per-key results of several jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(results: Mapping[str, DataFrame], keys: Sequence[str], value: str) -> DataFrame:
    """One row per key found in any result, with one column per result holding its ``value``.

    Keys match by exact text, null matching null. A result that lacks a key, or
    holds null for it, gives null. The results are stacked and pivoted by one
    grouped aggregation, so this costs a single shuffle of one row per key and
    result rather than a chain of outer joins.
    """
    stacked = None
    for name, df in results.items():
        part = df.select(*[F.col(k) for k in keys], F.lit(name).alias("_source"), F.col(value).alias("_value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    if stacked is None:
        raise ValueError("no results to compare")
    pivoted = [F.max(F.when(F.col("_source") == name, F.col("_value"))).alias(name) for name in results]
    return stacked.groupBy(*keys).agg(*pivoted)


def differing(df: DataFrame, left: str, right: str) -> DataFrame:
    """Rows where two columns differ: null differs from a number, two nulls are equal."""
    return df.where(~F.col(left).eqNullSafe(F.col(right)))
