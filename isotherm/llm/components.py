"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.tables import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.col("low").alias("other")), F.struct(F.col("low").alias("node"), F.col("high").alias("other")))).alias("l")).select("l.*")


def _star(neighbours: DataFrame, only_higher: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself."""
    lowest = neighbours.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("lowest"))
    linked = neighbours.join(lowest, "node")
    if only_higher:
        moved = linked.where(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("lowest").alias("low"))
    else:
        ends = F.explode(F.array("node", "other")).alias("high")
        moved = linked.select(ends, F.col("lowest").alias("low")).where(F.col("high") != F.col("low"))
    return moved.distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): every linked node with the smallest node it can reach.

    Alternates large-star and small-star steps until the links no longer change; their number
    never grows. Each round is stored, so a lost executor costs one round at most. Nodes without
    a link to another node are not returned.
    """
    current = stored(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct(),
        "links",
    )
    before, now = None, _state(current)
    while now != before and now[0]:
        large = _star(_both_ways(current), only_higher=True)
        current = stored(_star(large.select(F.col("high").alias("node"), F.col("low").alias("other")), only_higher=False), "links")
        before, now = now, _state(current)
    ends = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return ends.union(current.select(F.col("low"), F.col("low"))).distinct()
