"""Balanced label propagation: linked documents move together while shard sizes stay equal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.numbering import number_within, range_of
from isotherm.llm.tables import stored


def _sizes(table: DataFrame, shards: int) -> list[int]:
    found = {row["shard"]: row["count"] for row in table.groupBy("shard").count().collect()}
    return [found.get(shard, 0) for shard in range(shards)]


def propagate(linked: DataFrame, room: list[int], rounds: int = 20) -> DataFrame:
    """Move linked documents towards their neighbours' shards, at most ``room[shard]`` in each.

    ``linked`` has ``link`` (documents with an equal one are neighbours), ``shard`` and ``id``,
    unique per row. In each round every group elects the fullest of its shards that can still take
    documents; its other members ask to go there unless their own shard holds more of the group.
    Requests in opposite directions are granted in equal numbers, then free room is dealt out. The
    rounds end when nothing moves; a group larger than a shard thus fills one shard after another.
    """
    shards = len(room)
    for _ in range(rounds):
        free = [most - size for most, size in zip(room, _sizes(linked, shards), strict=True)]
        free_room = F.element_at(F.array(*[F.lit(n).cast("long") for n in free]), F.col("shard") + 1)
        counts = linked.groupBy("link", "shard").agg(F.count("*").alias("n"))
        counts = counts.withColumn("rank", F.struct("n", F.xxhash64("link", "shard").alias("tie")))
        best = counts.groupBy("link").agg(
            F.coalesce(F.max_by(F.when(free_room > 0, F.col("shard")), F.when(free_room > 0, F.col("rank"))), F.max_by("shard", "rank")).alias("target"),
            F.coalesce(F.max(F.when(free_room > 0, F.col("rank"))), F.max("rank")).alias("target_rank"),
        )
        leaving = counts.join(best, "link").where(F.col("rank") < F.col("target_rank")).select("link", "shard", "target")
        asked = stored(linked.join(leaving, ["link", "shard"]), "shard-requests")
        ways = asked.groupBy("shard", "target").agg(F.count("*").alias("n"))
        back = ways.select(F.col("target").alias("shard"), F.col("shard").alias("target"), F.col("n").alias("back"))
        ways = ways.join(back, ["shard", "target"], "left").withColumn("swapped", F.least("n", F.coalesce("back", F.lit(0))))
        rest = F.col("n") - F.col("swapped")
        earlier = F.sum(rest).over(Window.partitionBy("target").orderBy("shard")) - rest
        target_room = F.element_at(F.array(*[F.lit(n).cast("long") for n in free]), F.col("target") + 1)
        granted = F.col("swapped") + F.greatest(F.lit(0), F.least(rest, target_room - earlier))
        ways = stored(ways.select("shard", "target", granted.alias("granted")).where("granted > 0"), "shard-quotas")
        if ways.isEmpty():
            break
        moved = number_within(asked, ["shard", "target"], ["id"], "place").join(ways, ["shard", "target"]).where("place < granted")
        linked = stored(
            linked.join(moved.select("id", "target"), "id", "left")
            .withColumn("shard", F.coalesce("target", "shard"))
            .drop("target"),
            "shards",
        )
    return linked


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Put every document into one of ``shards`` shards whose row counts differ by one at most.

    ``documents`` has ``link``: documents with an equal, non-null link belong together. Adds
    ``shard`` and ``slot``, the document's place in its shard, gapless from 0. Linked documents are
    placed by label propagation; the others fill what room is left. Repeated rows are rows of their
    own; an empty table gives an empty result.
    """
    numbered = stored(documents.withColumn("id", F.monotonically_increasing_id()), "documents")
    total = numbered.count()
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    groups = numbered.where("link is not null").groupBy("link").agg(F.count("*").alias("n")).where("n > 1")
    linked = stored(numbered.select("id", "link").join(groups, "link", "left_semi"), "linked")
    linked = number_within(linked, [], ["id"], "place").select("id", "link", (F.col("place") % shards).cast("int").alias("shard"))
    linked = propagate(stored(linked, "shards"), room)

    ends, end = [], 0
    for most, size in zip(room, _sizes(linked, shards), strict=True):
        end += most - size
        ends.append(end)
    alone = stored(numbered.select("id").join(linked, "id", "left_anti"), "alone")
    alone = number_within(alone, [], ["id"], "place").select("id", range_of(F.col("place"), ends).cast("int").alias("shard"))
    placed = stored(numbered.join(linked.select("id", "shard").union(alone), "id"), "placed")
    return number_within(placed, ["shard"], ["id"], "slot").drop("id")
