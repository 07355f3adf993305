"""File sinks: JSON lines and headerless CSV, refusing or replacing earlier output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.functions import tuple_text
from isotherm.sources.csv import CSV_QUOTING


# Stands for a quoted empty field while CSV is read, since the reader takes both kinds for null.
_EMPTY = "\u0000"


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_json(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """One JSON object per row; null fields are left out.

    Without ``overwrite`` an existing output folder is an error; with it the
    folder's earlier content is replaced, so a rerun gives the same output.
    """
    df.write.mode(_mode(overwrite)).option("ignoreNullFields", True).json(path)


# Writer settings for plain headerless CSV: fields holding the separator or a
# quote are quoted, quotes inside are doubled, null is an empty field and
# surrounding spaces are written as they are.
_CSV_WRITE = {
    "sep": CSV_QUOTING["sep"],
    "quote": CSV_QUOTING["quote"],
    "escape": CSV_QUOTING["escape"],
    "escapeQuotes": True,
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, header: bool = False, overwrite: bool = False) -> None:
    """Flat CSV lines, one per row, without a header unless asked for."""
    df.write.mode(_mode(overwrite)).options(**_CSV_WRITE).option("header", header).csv(path)


def render_tuples(df: DataFrame) -> DataFrame:
    """Replace each struct column by its ``(a,b,...)`` text, null members empty."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            cols.append(tuple_text(*[df[f.name][m.name] for m in f.dataType.fields]).alias(f.name))
        else:
            cols.append(df[f.name])
    return df.select(*cols)


def write_csv_tuples(
    df: DataFrame, path: str, parts: int | None = None, keys: Sequence[str] | None = None, overwrite: bool = False
) -> None:
    """Headerless CSV in which each tuple (struct) column is written as one ``(a,b)`` field.

    With ``parts`` the rows are range-partitioned on ``keys`` into that many
    partitions, one part file each: ranges are cut from a sample of the keys,
    so every part gets rows whenever there are at least ``parts`` distinct keys.
    Meant for per-key results; the sample is read from the result, which
    adaptive execution has already computed by then.
    """
    out = render_tuples(df)
    if parts:
        out = out.repartitionByRange(parts, *(keys or out.columns[:1]))
    write_csv(out, path, header=False, overwrite=overwrite)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new Parquet folder and read from there, so that later uses share one run."""
    df.write.mode(_mode(False)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_json_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines back with an explicit schema, since null fields were left out."""
    return spark.read.schema(schema).json(path)


def read_csv_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV output back with an explicit schema; quoted empty fields are empty, others null."""
    reader = spark.read.schema(schema).options(**CSV_QUOTING).option("nullValue", "").option("emptyValue", _EMPTY)
    rows = reader.option("header", False).csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({name: F.when(rows[name] != _EMPTY, rows[name]).when(rows[name] == _EMPTY, "") for name in texts})
