"""Upserts into the keyed table of maxima: inserts, larger-wins, idempotence, failed batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from isotherm.sinks import MaxTable

SCHEMA = "City STRING, Country STRING, max_AverageTemperature DOUBLE"

# Every batch below is made up for the tests.


def rows(table):
    return {(r[0], r[1]): r[2] for r in table.read().collect()}


def test_upsert_rules(spark, workdir):
    table = MaxTable(spark, os.path.join(workdir, "t"), ["City", "Country"], "max_AverageTemperature")
    assert rows(table) == {} and table.version() is None
    table.upsert(spark.createDataFrame([("A", "X", 1.0), ("B", "X", None), (None, "X", 3.0)], SCHEMA))
    table.upsert(spark.createDataFrame([("A", "X", 0.5), ("B", "X", 2.0), ("C", "Y", None), (None, "X", 4.0)], SCHEMA))
    assert rows(table) == {("A", "X"): 1.0, ("B", "X"): 2.0, ("C", "Y"): None, (None, "X"): 4.0}
    assert table.version() == 1


def test_reapplying_a_batch_changes_nothing(spark, workdir):
    path = os.path.join(workdir, "t")
    batch = spark.createDataFrame([("A", "X", 1.0), ("B", "X", float("nan"))], SCHEMA)
    table = MaxTable(spark, path, ["City", "Country"], "max_AverageTemperature")
    table.upsert(batch)
    before = rows(table)
    MaxTable(spark, path, ["City", "Country"], "max_AverageTemperature").upsert(batch)
    after = rows(MaxTable(spark, path, ["City", "Country"], "max_AverageTemperature"))
    assert after.keys() == before.keys() and after[("A", "X")] == 1.0


def test_failed_batch_leaves_table_unchanged(spark, workdir):
    path = os.path.join(workdir, "t")
    table = MaxTable(spark, path, ["City", "Country"], "max_AverageTemperature")
    table.upsert(spark.createDataFrame([("A", "X", 1.0)], SCHEMA))
    bad = spark.createDataFrame([("A", "X", "9.0"), ("B", "X", "oops")], "City STRING, Country STRING, v STRING")
    failing = bad.select("City", "Country", F.col("v").cast("double").alias("max_AverageTemperature")).withColumn(
        "max_AverageTemperature", F.when(F.col("City") == "B", F.raise_error(F.lit("bad batch"))).otherwise(F.col("max_AverageTemperature"))
    )
    with pytest.raises(Exception):
        table.upsert(failing)
    fresh = MaxTable(spark, path, ["City", "Country"], "max_AverageTemperature")
    assert rows(fresh) == {("A", "X"): 1.0} and fresh.version() == 0


def test_two_writers_take_turns(spark, workdir):
    def table():
        return MaxTable(spark, os.path.join(workdir, "t"), ["City", "Country"], "max_AverageTemperature")

    first, second = table(), table()
    for writer, city in ((first, "A"), (first, "B"), (second, "C"), (first, "D")):
        writer.upsert(spark.createDataFrame([(city, "X", 1.0)], SCHEMA))
    assert set(rows(table())) == {(city, "X") for city in "ABCD"}
