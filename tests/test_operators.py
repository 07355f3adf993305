"""Operators that the jobs do not use by default, each on a few made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from isotherm.operators import (
    apply_schema,
    bag_max,
    cast_measure,
    group_max,
    group_max_nested,
    group_rows,
    group_rows_chunked,
    group_values,
    project,
    repartition_by_keys,
    spread_output,
    to_records,
)
from isotherm.schema import READING_SCHEMA, TEXT_SCHEMA, record_schema

# Made-up readings for the tests.
ROWS = [
    ("1900-01-01", "1.5", "0.5", "A", "X", "1N", "1E"),
    ("1900-02-01", None, None, "A", "X", "1N", "1E"),
    ("1900-03-01", "NaN", "0.5", "B", "X", "1N", "1E"),
    ("1900-04-01", "-2.0", "0.5", "B", "X", "1N", "1E"),
    ("1900-05-01", None, None, "C", "Y", "1N", "1E"),
]


@pytest.fixture
def text_rows(spark):
    return spark.createDataFrame(ROWS, TEXT_SCHEMA)


def test_apply_schema_types_and_fails(spark, text_rows):
    typed = apply_schema(text_rows.toDF(*[f"_{i}" for i in range(7)]), READING_SCHEMA)
    assert typed.schema == READING_SCHEMA
    assert [r["AverageTemperature"] for r in typed.orderBy("dt").collect()][:2] == [1.5, None]
    bad = spark.createDataFrame([("d", "warm", "u", "A", "X", "1N", "1E")], TEXT_SCHEMA)
    with pytest.raises(Exception, match="warm"):
        apply_schema(bad, READING_SCHEMA).collect()


def test_cast_measure_policies(spark):
    df = spark.createDataFrame([(" 2.5\t",), ("",), ("x",)], "AverageTemperature STRING")
    assert [r[0] for r in cast_measure(df, on_error="null").collect()] == [2.5, None, None]
    with pytest.raises(Exception, match="Malformed"):
        cast_measure(df.where(F.col("AverageTemperature") == "x")).collect()


def test_to_records_fills_the_primitive(spark, text_rows):
    records = to_records(apply_schema(text_rows, READING_SCHEMA))
    assert records.schema == record_schema()
    assert records.where(F.col("city") == "C").first()["averageTemperature"] == 0.0


def test_group_aggregates(spark, text_rows):
    typed = apply_schema(text_rows, READING_SCHEMA)
    maxima = {(r[0], r[1]): r[2] for r in group_max(typed, ["City", "Country"], "AverageTemperature").collect()}
    assert maxima[("A", "X")] == 1.5 and maxima[("C", "Y")] is None
    assert maxima[("B", "X")] != maxima[("B", "X")]
    nested = group_max_nested(typed, ["City", "Country"], "AverageTemperature", partitions=3)
    assert nested.rdd.getNumPartitions() == 3
    bags = group_rows(typed, ["City", "Country"])
    from_bags = {tuple(r["group"]): r[1] for r in bag_max(bags, "rows", "AverageTemperature").collect()}
    assert from_bags[("A", "X")] == 1.5 and from_bags[("C", "Y")] is None
    values = {tuple(r["group"]): sorted(r["values"], key=repr) for r in group_values(typed, ["City", "Country"], "AverageTemperature").collect()}
    assert values[("A", "X")] == sorted([1.5, None], key=repr)


def test_partitioning_changes_no_values(spark, text_rows):
    typed = apply_schema(text_rows, READING_SCHEMA)
    base = sorted(map(tuple, group_max(typed, ["City", "Country"], "AverageTemperature").fillna(-999.0).collect()))
    moved = repartition_by_keys(typed, ["Country", "City"], 4)
    assert moved.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, group_max(moved, ["City", "Country"], "AverageTemperature").fillna(-999.0).collect())) == base
    assert spread_output(typed, 5, ["City"]).rdd.getNumPartitions() == 5
    assert project(typed, ["Country", "City"]).columns == ["Country", "City"]


def test_chunked_bags_hold_each_group_exactly(spark):
    # Made-up rows: one hot key with most of the rows, a few small keys.
    rows = [("hot", "X", float(i)) for i in range(500)] + [(f"k{i}", "Y", float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "City STRING, Country STRING, v DOUBLE").repartition(6)
    chunked = group_rows_chunked(df, ["City", "Country"], max_rows=40).collect()
    assert max(len(r["rows"]) for r in chunked) <= 40
    assert sum(1 for r in chunked if r["group"]["City"] == "hot") >= 500 // 40
    merged = {}
    for r in chunked:
        merged.setdefault(tuple(r["group"]), []).extend(tuple(m) for m in r["rows"])
    whole = {tuple(r["group"]): sorted(tuple(m) for m in r["rows"]) for r in group_rows(df, ["City", "Country"]).collect()}
    assert {k: sorted(v) for k, v in merged.items()} == whole
