"""Per-batch outputs written once: a replayed batch finds its output committed and skips it.

Layout under the folder: ``batches/<batch>-<token>/`` holds one batch's JSON
lines and ``log/`` one row per committed batch. An output becomes visible only
when its log row is appended, after it was written in full; readers follow the
log, so an attempt that failed midway is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.sinks.files import write_json

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), True),
        T.StructField("batch", T.LongType(), False),
        T.StructField("output", T.StringType(), False),
    ]
)


class BatchLog:
    """JSON-lines outputs, one per source and batch id, under ``path``.

    Each stream that writes here numbers its own batches, so it names itself as the source."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.path}/log")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def committed(self, batch: int, source: str = "") -> bool:
        log = self._log()
        same = (F.col("batch") == batch) & (F.coalesce("source", F.lit("")) == source)
        return log is not None and not log.where(same).isEmpty()

    def write(self, df: DataFrame, batch: int, source: str = "") -> None:
        """Write ``df`` as the output of ``batch`` unless that batch is already committed."""
        if self.committed(batch, source):
            return
        output = f"{self.path}/batches/{batch:020d}-{uuid.uuid4().hex}"
        write_json(df, output)
        entry = self.spark.createDataFrame([(source, int(batch), output)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def read(self, schema: T.StructType) -> DataFrame:
        """All committed outputs, one per batch, read with ``schema``."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], schema)
        folder = r"/batches/([^/]+)/[^/]*$"
        outputs = log.groupBy("source", "batch").agg(F.min("output").alias("output"))
        outputs = outputs.select(F.regexp_extract(F.concat("output", F.lit("/")), folder, 1).alias("_folder"))
        rows = self.spark.read.schema(schema).option("recursiveFileLookup", True).json(f"{self.path}/batches")
        rows = rows.withColumn("_folder", F.regexp_extract("_metadata.file_path", folder, 1))
        return rows.join(outputs, "_folder", "left_semi").select(*schema.names)
