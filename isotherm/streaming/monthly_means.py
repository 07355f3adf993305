"""Monthly means kept current while files arrive, where a later correction replaces the reading it corrects."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from isotherm.plans.climate import month_of, typed_lines
from isotherm.schema import KEYS, MEASURE
from isotherm.sinks import KeyedTable
from isotherm.streaming.jobs import positioned_line_stream

MEANS_SCHEMA = T.StructType([
    T.StructField("City", T.StringType()), T.StructField("Country", T.StringType()), T.StructField("month", T.IntegerType()),
    T.StructField("mean_temperature", T.DoubleType()), T.StructField("readings", T.LongType()),
])
#: A city's readings, one per date, packed as ``READING``, and the names of their files in ascending order.
STATE = "file_names array<string>, readings binary"
#: Days since 1970, the reading, and the place of its line: the file's number among the names, the offset
#: of the file split, and the line's number in the task that read it.
READING = np.dtype([("day", "i4"), ("file", "i4"), ("block_start", "i8"), ("line", "i8"), (MEASURE, "f8")])


def _last_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number a task's lines and keep the last one of each city, date and file split in a batch, so that few are shuffled."""
    first = 0
    for batch in batches:
        lines = pa.Table.from_batches([batch]).append_column("line", pa.array(np.arange(first, first + len(batch))))
        last = lines.group_by([*KEYS, "day", "file_name", "block_start"]).aggregate([("line", "max")])
        yield from lines.take(pc.subtract(last["line_max"], first)).to_batches()
        first += len(batch)


def _update(city: tuple[str, str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take a city's new lines into its state and return the means of the months that they touch."""
    names, packed = state.get if state.exists else ([], b"")
    names, parts = [*names], [np.frombuffer(packed, READING)]
    for batch in batches:
        files, new_names = pd.factorize(batch["file_name"])
        part = np.empty(len(batch), READING)
        part["file"] = files + len(names)
        for name in ("day", "block_start", "line", MEASURE):
            part[name] = batch[name]
        names.extend(new_names)
        parts.append(part)
    rows = np.concatenate(parts)
    ordered = sorted(set(names))
    number = {name: i for i, name in enumerate(ordered)}
    rows["file"] = np.array([number[name] for name in names], "i4")[rows["file"]]
    order = np.lexsort([rows[name] for name in ("line", "block_start", "file", "day")])
    order = order[np.append(np.diff(rows["day"][order]) != 0, True)]
    rows, is_new = rows[order], order >= len(parts[0])
    used, rows["file"] = np.unique(rows["file"], return_inverse=True)
    state.update(([ordered[i] for i in used], rows.tobytes()))
    month = rows["day"].astype("M8[D]").astype("M8[M]").astype(int) % 12 + 1
    months = {m: rows[MEASURE][month == m].tolist() for m in np.unique(month[is_new]).tolist()}
    means = [(*city, m, math.fsum(values) / len(values), len(values)) for m, values in months.items()]
    if means:
        yield pd.DataFrame(means, columns=MEANS_SCHEMA.names)


def live_monthly_means(
    spark: SparkSession, input_path: str, table_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process the arrived files and return each city's mean temperature per month of the year.

    Lines count as in ``climate.latest_readings``: of several for one city and date, that in the greatest
    file_name and there the last one, whenever it arrives. Spark's state store keeps one reading per city
    and date, so a batch costs what it brings, and a mean is always computed from the readings that count
    now. A malformed line fails its batch, which leaves table and state as they were.
    """
    table = KeyedTable(spark, table_path, MEANS_SCHEMA, [*KEYS, "month"])
    lines = typed_lines(positioned_line_stream(spark, input_path, max_files_per_trigger), keep=["file_name", "block_start"])
    day = F.unix_date(F.col("dt").try_cast("date")).alias("day")
    dated = lines.where(month_of("dt").isNotNull()).select(*KEYS, day, MEASURE, "file_name", "block_start")
    last = dated.mapInArrow(_last_lines, T.StructType([*dated.schema.fields, T.StructField("line", T.LongType())]))
    means = last.groupBy(*KEYS).applyInPandasWithState(_update, MEANS_SCHEMA, STATE, "update", GroupStateTimeout.NoTimeout)
    writer = means.writeStream.outputMode("update").foreachBatch(lambda batch, _: table.upsert(batch))
    writer.option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start().awaitTermination()
    return table.read()
