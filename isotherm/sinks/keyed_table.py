"""Keyed tables updated batch by batch with all-or-nothing commits.

Layout under the table folder:

- ``snapshots/<version>-<token>/``: one Parquet snapshot per applied batch,
  one row per key;
- ``log/``: a small Parquet table with one row per committed snapshot.

An upsert reads the current snapshot, merges the batch into it with one
grouped aggregate, writes a new snapshot and only then appends its log row. A
batch that fails before the log row is written leaves the table as it was,
and applying the last batch twice gives the same rows. Old snapshots are kept;
readers only follow the log. A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("snapshot", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


class KeyedTable:
    """Rows of the columns in ``schema``, one per combination of ``keys``, stored as committed snapshots under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    @property
    def _log_path(self) -> str:
        return f"{self.path}/log"

    def _latest(self) -> tuple[int, str] | None:
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path)
            rows = log.orderBy(F.desc("version"), F.desc("committed_at")).limit(1).collect()
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return (rows[0]["version"], rows[0]["snapshot"]) if rows else None

    def version(self) -> int | None:
        """Version of the last committed snapshot, or None for an empty table."""
        latest = self._latest()
        return None if latest is None else latest[0]

    def read(self) -> DataFrame:
        """The table's rows; none before the first commit."""
        latest = self._latest()
        return self.spark.createDataFrame([], self.schema) if latest is None else self.spark.read.parquet(latest[1])

    def merged(self, rows: DataFrame) -> DataFrame:
        """One row per key out of stored and new ``rows``, told apart by the column ``_new``: the new one, if any."""
        values = F.struct(*[name for name in self.schema.names if name not in self.keys])
        return rows.groupBy(*self.keys).agg(F.max_by(values, "_new").alias("_last")).select(*self.keys, "_last.*")

    def upsert(self, batch: DataFrame) -> None:
        """Merge a batch of rows into the table and commit a new snapshot.

        New keys are inserted and known ones merged; keys absent from the batch
        are unchanged. ``batch`` is computed once. Versions go on from the log,
        whichever stream writes.
        """
        latest = self._latest()
        version = 0 if latest is None else latest[0] + 1
        rows = batch.select(*self.schema.names, F.lit(True).alias("_new"))
        if latest is not None:
            stored = self.spark.read.parquet(latest[1]).select(*self.schema.names, F.lit(False).alias("_new"))
            rows = stored.unionByName(rows)
        snapshot = f"{self.path}/snapshots/{version:020d}-{uuid.uuid4().hex}"
        self.merged(rows).select(*self.schema.names).write.mode("errorifexists").parquet(snapshot)
        entry = self.spark.createDataFrame(
            [(int(version), snapshot)], "version BIGINT, snapshot STRING"
        ).select("version", "snapshot", F.current_timestamp().alias("committed_at"))
        entry.coalesce(1).write.mode("append").parquet(self._log_path)


class MaxTable(KeyedTable):
    """Per-key maxima: a known key keeps the larger of its stored and new values, null only when both are null."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], value: str):
        fields = [T.StructField(k, T.StringType(), True) for k in keys] + [T.StructField(value, T.DoubleType(), True)]
        super().__init__(spark, path, T.StructType(fields), keys)
        self.value = value

    def merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.max(self.value).alias(self.value))
