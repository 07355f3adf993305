"""Find the passages of benchmark items in documents with a prefix-filtered set join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.tables import broadcast_up_to, stored
from isotherm.llm.words import lower_words

#: Words of a window; an item with fewer is one window.
WINDOW = 10
#: Most words that are broadcast for counting; beyond, the join shuffles.
BROADCAST_ROWS = 200_000
#: Bytes of item windows that are compared with all documents at a time.
BLOCK_BYTES = 32_000_000


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """(window, items): each distinct window of consecutive item words with the ids of its items."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), lower_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.where(F.size("words") > 0).select("item_id", F.explode(F.transform(starts, lambda start: F.slice("words", start, size))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def _rarest_words(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """(word, window, items, place): each window under the one of its words that documents hold least.

    A document window equals an item's only if it holds every word, so one word, the rarest, is
    all that the join has to look up. Counts cover all documents.
    """
    entries = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    vocabulary = stored(entries.select("word").distinct(), "vocabulary")
    found = documents.select(F.explode("words").alias("word")).join(broadcast_up_to(vocabulary, BROADCAST_ROWS), "word")
    counts = found.groupBy("word").agg(F.count("*").alias("n"))
    rank = F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.col("word"), F.col("place"))
    return (
        entries.join(counts, "word", "left")
        .groupBy("window")
        .agg(F.first("items").alias("items"), F.min(rank).alias("rarest"))
        .select("rarest.word", "window", "items", "rarest.place")
    )


def _hits(split: DataFrame, by_word: DataFrame) -> DataFrame:
    """(doc_id, row, n_words, covered, items) where a window occurs, and once for each document, from the row of ``by_word`` without word."""
    places = split.select("doc_id", "row", "words", F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("at", "word"))
    start = F.col("at") - F.col("place")
    same = (start >= 0) & (start + F.size("window") <= F.size("words") + 1) & (F.slice("words", F.greatest(start, F.lit(1)), F.size("window")) == F.col("window"))
    hits = places.join(F.broadcast(by_word), "word").where((F.col("word") == "") | same)
    return hits.select(
        "doc_id",
        "row",
        F.when(F.col("word") == "", F.size("words")).alias("n_words"),
        F.when(F.col("word") != "", F.sequence(start, start + F.size("window") - 1)).alias("covered"),
        "items",
    )


def mark_contamination(documents: DataFrame, items: DataFrame, size: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with what it shares with ``items`` (item_id, text).

    ``n_words``; ``n_hit``, the words inside any occurrence of an item's window; ``items``, the
    sorted ids, as text, of items with occurring windows (an item without an id is not listed). Null texts have no words; items without
    words match nothing. Only one row per document and true occurrences leave the scan. Windows are
    broadcast; those of large collections go in blocks of ``block_bytes``, each in a scan of its own,
    since no word of a document then has to be shuffled.
    """
    split = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), lower_words(F.col("text")).alias("words"))
    windows = stored(item_windows(items, size), "item-windows")
    by_word = stored(_rarest_words(windows, split), "prefix-words")
    marker = documents.sparkSession.range(1).select(
        F.lit("").alias("word"), F.array().cast("array<string>").alias("window"), F.array().cast("array<string>").alias("items"), F.lit(0).alias("place")
    )
    bytes_held = by_word.agg(F.sum(64 + 24 * F.size("window") + F.octet_length(F.array_join(F.concat("window", "items"), " ")))).first()[0] or 0
    blocks = 1 + int(bytes_held) // block_bytes
    if blocks == 1:
        found = _hits(split, by_word.unionByName(marker))
    else:
        numbered = stored(documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "numbered-documents")
        split = numbered.select("doc_id", "row", lower_words(F.col("text")).alias("words"))
        own = F.pmod(F.xxhash64("window"), F.lit(blocks))
        found = _hits(split, marker)
        for block in range(blocks):
            found = found.unionByName(stored(_hits(split, by_word.where(own == block)), "window-hits"))
    return found.groupBy("doc_id", "row").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    ).drop("row")
