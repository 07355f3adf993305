"""Raw text lines of by-city files, optionally with their position in the file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _paths(path: str | Sequence[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def read_lines(spark: SparkSession, path: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """One ``value`` row per text line, without its line end, headers included."""
    return spark.read.option("recursiveFileLookup", recursive).text(_paths(path))


def with_position(lines: DataFrame) -> DataFrame:
    """Add the file that each scanned line comes from and the byte offset of its file split.

    ``file_name`` is the file's own name or, if the files lie in folders partitioned by
    ``file_name``, the name that such a folder stands for. Folder names escape characters that
    file systems reserve, and paths escape them again.
    """
    name = F.regexp_extract("_metadata.file_path", "file_name=([^/]+)/[^/]*$", 1)
    for _ in range(2):
        # Few names are escaped, and decoding each line's would take longer than reading the line.
        name = F.when(name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))).otherwise(name)
    return lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.when(name != "", name).otherwise(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        "value",
    )


def read_positioned_lines(spark: SparkSession, path: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """Text lines with the file they come from and their place in the scan.

    ``block_start`` is the byte offset of the file split that read the line and
    ``seq`` grows with the line's position inside that split. Both are stable
    across task retries, because a split is always read the same way.
    """
    return with_position(read_lines(spark, path, recursive)).withColumn("seq", F.monotonically_increasing_id())


def number_selected_lines(positioned: DataFrame, keep: Column) -> DataFrame:
    """Line numbers (0-based, per file) of the positioned lines for which ``keep`` holds.

    Two branches over the same scan: every line is reduced to a count and the
    first ``seq`` per file split (a plain hash aggregate, one row per split),
    and a window over the splits of one file turns those into line offsets; the
    kept lines are then joined to their split's offset. Only the kept lines and
    one row per split cross a shuffle, so the cost stays that of a scan when
    the predicate is selective, such as finding rejected lines.
    """
    per_split = positioned.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("seq").alias("first_seq")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.withColumn("offset", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)))
    kept = positioned.where(keep)
    return kept.join(offsets, ["file_path", "block_start"]).select(
        "file_path",
        "file_name",
        (F.col("offset") + F.col("seq") - F.col("first_seq")).alias("line_no"),
        "value",
    )
