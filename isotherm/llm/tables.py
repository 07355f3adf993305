"""Intermediate tables in the cluster's shared folder, and checks of a table's size."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share: the session's checkpoint folder.

    Only a local session may go without one; it then gets a fresh temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that nothing uses yet."""
    return f"{shared_folder(spark)}/isotherm-{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once and read back: later steps neither recompute it nor lose it with an executor."""
    spark = table.sparkSession
    path = new_path(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def broadcast_up_to(table: DataFrame, max_rows: int) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``max_rows`` rows, else as it is."""
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
