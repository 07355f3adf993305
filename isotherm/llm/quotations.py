"""Conversations rebuilt from the passages that messages quote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.tables import stored

#: Quote marks in front of a line, with or without spaces between them.
MARKS = r"^(?:[ \t]*>)+"

#: Words of a paragraph that shows its origin even if several messages wrote it.
TELLING = 4
#: Consecutive message numbers that are compared in one task.
RUN = 65_536


def passages(messages: DataFrame) -> DataFrame:
    """(message, place, level, passage): runs of lines at one quote level, without their marks.

    Level 0 is what the writer added. Empty runs are left out.
    """
    lines = messages.select("message", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    parsed = F.transform("lines", lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, MARKS + "[ \t]?", "").alias("line"),
    ))
    lines = lines.withColumn("lines", parsed)
    begins = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i == 0) | (F.get("lines", i)["level"] != F.get("lines", F.greatest(i - 1, F.lit(0)))["level"]))
    runs = lines.withColumn("begins", begins).select("message", "lines", "begins", F.posexplode("begins").alias("place", "begin"))
    end = F.coalesce(F.get("begins", F.col("place") + 1), F.size("lines"))
    run = F.slice("lines", F.col("begin") + 1, end - F.col("begin"))
    text = F.regexp_replace(F.array_join(F.transform(run, lambda line: line["line"]), "\n"), r"^\s+|\s+$", "")
    return runs.select("message", "place", F.get("lines", F.col("begin"))["level"].alias("level"), text.alias("passage")).where("passage != ''")


def latest_before(quoted: DataFrame, written: DataFrame) -> DataFrame:
    """``quoted`` (key, message, ...) with ``origin``: the latest earlier message of ``written`` (key, message) with the same key.

    Rows without one are left out. Messages are compared within runs of ``RUN`` consecutive numbers,
    and runs by their last message, so a passage that very many messages hold fills no task.
    """
    run = F.floor(F.col("message") / RUN).alias("run")
    both = quoted.select("*", run, F.lit(None).cast("long").alias("writer")).unionByName(written.select("key", "message", run, F.col("message").alias("writer")), allowMissingColumns=True)
    earlier = Window.partitionBy("key", "run").orderBy("message").rangeBetween(Window.unboundedPreceding, -1)
    runs = both.groupBy("key", "run").agg(F.max("writer").alias("last"))
    runs = runs.withColumn("before", F.max("last").over(Window.partitionBy("key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1))).drop("last")
    found = both.withColumn("near", F.max("writer").over(earlier)).where("writer is null").join(runs, ["key", "run"])
    return found.withColumn("origin", F.coalesce("near", "before")).where("origin is not null").drop("run", "writer", "near", "before")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Each row of ``messages`` (message, text) with its place in the conversation that quotes show.

    ``message`` is unique and grows with time. Quotes are compared by paragraph, whatever their case
    and spacing, so part of a message is enough. A quoted paragraph belongs to the latest earlier
    message that wrote it; one of fewer than ``TELLING`` words tells nothing if several messages wrote
    it. A message answers the earlier one from which it quotes most at the lowest level that is known.
    Returns message, ``parent``, ``conversation`` (its first message), ``turn`` (from 0, in order of
    time, so answers follow what they answer) and ``own_text``, the text without quotes. Null texts
    quote nothing.
    """
    parts = stored(passages(messages), "passages")
    paragraphs = parts.select("message", "level", F.explode(F.split("passage", r"\n\s*\n")).alias("paragraph"))
    paragraphs = paragraphs.withColumn("words", F.trim(F.lower(F.regexp_replace("paragraph", r"\s+", " ")))).where("words != ''")
    paragraphs = stored(paragraphs.select("message", "level", F.xxhash64("words").alias("key"), F.length("words").alias("size"), (F.size(F.split("words", " ")) < TELLING).alias("short")), "paragraphs")
    written = paragraphs.where("level = 0").select("key", "message", "short")
    common = written.where("short").groupBy("key").agg(F.count_distinct("message").alias("n")).where("n > 1")
    quoted = paragraphs.where("level > 0").select("key", "message", "level", "size", "short").join(common, "key", "left_anti")
    origins = latest_before(quoted.drop("short"), written.select("key", "message")).groupBy("message", "level", "origin").agg(F.sum("size").alias("size"))
    parents = origins.groupBy("message").agg(F.min_by("origin", F.struct("level", -F.col("size"), -F.col("origin"))).alias("parent"))
    own = parts.where("level = 0").groupBy("message").agg(F.array_sort(F.collect_list(F.struct("place", "passage"))).alias("own"))
    own = own.select("message", F.array_join(F.transform("own", lambda part: part["passage"]), "\n").alias("own_text"))
    links = messages.select("message").join(parents, "message", "left")
    links = stored(links.withColumn("conversation", F.coalesce("parent", "message")), "replies")
    while True:
        ahead = links.select(F.col("message").alias("conversation"), F.col("conversation").alias("ahead"))
        moved = stored(links.join(ahead, "conversation").select("message", "parent", F.col("ahead").alias("conversation"), (F.col("ahead") != F.col("conversation")).alias("moved")), "replies")
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    turns = number_in_order(links)
    return turns.join(own, "message", "left").withColumn("own_text", F.coalesce("own_text", F.lit("")))


def number_in_order(links: DataFrame) -> DataFrame:
    """Add ``turn``, the message's place in its conversation.

    Messages are counted in runs of 1024 consecutive numbers first, so one long conversation is
    spread over many tasks.
    """
    runs = links.withColumn("run", F.floor(F.col("message") / 1024))
    sizes = runs.groupBy("conversation", "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conversation").orderBy("run")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("conversation", "run").orderBy("message")) - 1
    numbered = runs.withColumn("place", place).join(sizes.select("conversation", "run", before.alias("before")), ["conversation", "run"])
    return numbered.withColumn("turn", F.col("place") + F.col("before")).drop("run", "place", "before")
