"""Climate questions on a few made-up readings with results worked out by hand."""

from __future__ import annotations

import os
from datetime import date

import pytest

from isotherm.plans import climate
from isotherm.schema import COLUMNS, HEADER

SCHEMA = "dt string, AverageTemperature double, AverageTemperatureUncertainty string, City string, Country string, Latitude string, Longitude string"


@pytest.fixture
def tables(spark, workdir):
    rows = [("2000-01-01", 1.0, "A"), ("2000-01-01", 1.0, "A"), ("2000-01-01", 3.0, "A"), ("2001-01-01", 4.0, "A"), ("2001-02-01", 9.0, "A"),
            ("2001-05-01", float("nan"), "A"), ("2001-13-01", 50.0, "A"), (None, 50.0, "A"), ("2001-06-01", None, "B"), ("2001-01-01", 7.0, "C")]
    df = spark.createDataFrame([(dt, value, "u", city, "Land", "1N", "1E") for dt, value, city in rows], SCHEMA)
    df.write.parquet(os.path.join(workdir, "city_readings.parquet"))
    return workdir


def test_country_anomalies(spark, tables):
    got = {r["year"]: (r["anomaly"], r["cities"]) for r in climate.country_anomalies(spark, tables).collect()}
    # City A's normal January is 3: its values are 2 and 4. February and city C have one value each.
    assert got == {2000: (-1.0, 1), 2001: (pytest.approx(1 / 3), 2)}


def test_warming_trend(spark, tables):
    got = {r["City"]: (r["trend_per_decade"], r["months"]) for r in climate.warming_trend(spark, tables).collect()}
    # Anomalies -1, 1, 0 at months 0, 12, 13.
    assert got == {"A": (pytest.approx(120 * (12 - 0) / (313 - 625 / 3)), 3), "B": (None, 0), "C": (None, 1)}


def test_heat_records(spark, tables):
    got = {(r["City"], r["month"]): (r["AverageTemperature"], r["previous_record"]) for r in climate.heat_records(spark, tables).collect()}
    assert got == {("A", date(2000, 1, 1)): (3.0, None), ("A", date(2001, 1, 1)): (4.0, 3.0), ("A", date(2001, 2, 1)): (9.0, 4.0), ("C", date(2001, 1, 1)): (7.0, None)}


def test_series_gaps(spark, tables):
    rows = spark.read.parquet(os.path.join(tables, "city_readings.parquet"))
    got = [tuple(r) for r in climate.series_gaps(rows.where("not isnan(AverageTemperature)")).collect()]
    assert got == [("A", "Land", date(2000, 2, 1), date(2000, 12, 1), 11)]


def _store_lines(spark, folder, lines):
    rows = [(i, "a.csv", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string").write.parquet(os.path.join(folder, "reading_lines.parquet"))


def test_readings_table_drops_short_lines_without_a_reading(spark, workdir):
    _store_lines(spark, workdir, [HEADER, "d1,1.5,u,A,L,1N,1E", "d2,,u,A", 'd3,"",u'])
    assert [r["dt"] for r in climate.readings_table(spark, workdir, os.path.join(workdir, "out")).collect()] == ["d1"]


def test_readings_table_takes_the_last_line_and_replaces_output(spark, workdir):
    _store_lines(spark, workdir, [HEADER, 'd1,1.5,,"A, B",L,1N,1E', "d1,,u,A,L,1N,1E", 'd1, 2.5 ,u,"A, B",L,1N,1E,extra'])
    for _ in range(2):
        table = climate.readings_table(spark, workdir, os.path.join(workdir, "out"))
    assert table.columns == list(COLUMNS)
    assert [tuple(r) for r in table.collect()] == [("d1", 2.5, "u", "A, B", "L", "1N", "1E")]


@pytest.mark.parametrize("line", ["", "d1", "d1,1.5,u,A,L,1N", "d1,abc,u,A,L,1N,1E", "d1,NaN,u,A,L,1N,1E"])
def test_readings_table_fails_on_a_malformed_line(spark, workdir, line):
    _store_lines(spark, workdir, [HEADER, "d1,1.5,u,A,L,1N,1E", line])
    with pytest.raises(Exception, match="fewer than 7|Malformed"):
        climate.readings_table(spark, workdir, os.path.join(workdir, "out"))
