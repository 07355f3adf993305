"""Exact results of every job on a small golden file, sinks included."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from isotherm.plans import jobs, policies
from isotherm.schema import LENIENT_COLUMNS

from rows_and_files import write_file
from fixtures import (
    DROP_MISSING_MAX,
    GOLDEN,
    LENIENT_MAX,
    STRICT_AVG,
    STRICT_MAX,
    ZERO_FILL_AVG,
    ZERO_FILL_MAX,
)


@pytest.fixture
def golden(workdir):
    folder = os.path.join(workdir, "in")
    write_file(folder, "cities.csv", GOLDEN)
    return folder


def as_dict(df, value):
    return {(r["City"], r["Country"]): r[value] for r in df.collect()}


def test_max_strict_json(spark, golden, workdir):
    out = os.path.join(workdir, "out")
    result = jobs.max_strict(spark, golden, out)
    assert result.columns == ["City", "Country", "max_AverageTemperature"]
    assert as_dict(result, "max_AverageTemperature") == STRICT_MAX
    lines = [json.loads(line) for path in glob.glob(f"{out}/part-*") for line in open(path, encoding="utf-8")]
    assert {"City": "Blankton", "Country": "Norland"} in lines
    assert {"City": "Port, East", "Country": "Sudland", "max(AverageTemperature)": 26.75} in lines
    assert len(lines) == len(STRICT_MAX)


def test_max_strict_refuses_existing_output(spark, golden, workdir):
    out = os.path.join(workdir, "out")
    jobs.max_strict(spark, golden, out)
    with pytest.raises(Exception, match="already exists"):
        jobs.max_strict(spark, golden, out)


def test_max_records_replaces_output(spark, golden, workdir):
    out = os.path.join(workdir, "out")
    first = sorted(jobs.max_records(spark, golden, out).collect())
    second = jobs.max_records(spark, golden, out)
    assert second.columns == ["city", "country", "max_averageTemperature"]
    assert sorted(second.collect()) == first
    assert {(r[0], r[1]): r[2] for r in first} == ZERO_FILL_MAX


def test_zero_fill_and_csv(spark, golden, workdir):
    out = os.path.join(workdir, "out")
    result = jobs.max_zero_fill_csv(spark, golden, out)
    assert as_dict(result, "max_AverageTemperature") == ZERO_FILL_MAX
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{out}/part-*"))
    assert '"""Port"," East""",26.75' in text
    assert "City,Country,0.0" in text


def test_max_strict_csv_quotes(spark, golden, workdir):
    out = os.path.join(workdir, "out")
    result = jobs.max_strict_csv(spark, golden, out)
    assert as_dict(result, "max_AverageTemperature") == STRICT_MAX
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{out}/part-*"))
    assert '"Port, East",Sudland,26.75' in text
    assert "Blankton,Norland,\n" in text


def test_max_lenient_tuple_csv(spark, golden, workdir):
    out = os.path.join(workdir, "out")
    result = jobs.max_lenient(spark, golden, out)
    assert result.columns == ["group", "max_AverageTemperature"]
    got = {(r["group"]["City"], r["group"]["Country"]): r["max_AverageTemperature"] for r in result.collect()}
    assert got == LENIENT_MAX
    assert len(glob.glob(f"{out}/part-*")) == 5
    lines = sorted(line for p in glob.glob(f"{out}/part-*") for line in open(p, encoding="utf-8").read().splitlines())
    assert lines == sorted(
        [
            '"(Århus,Denmark)",17.25',
            '"(Frostby,Norland)",-12.25',
            '"(Blankton,Norland)",',
            '"(London,United Kingdom)",18.0',
            '"(London,Canada)",21.5',
            '"(Port, East,Sudland)",26.75',
            '"(City,Country)",',
        ]
    )


def test_drop_missing(spark, golden, workdir):
    result = jobs.max_drop_missing(spark, golden, os.path.join(workdir, "out"))
    assert as_dict(result, "max_AverageTemperature") == DROP_MISSING_MAX


def test_permissive_matches_strict_on_clean_input(spark, golden, workdir):
    result = jobs.max_permissive(spark, golden, os.path.join(workdir, "out"))
    assert as_dict(result, "max_AverageTemperature") == STRICT_MAX


def test_means(spark, golden):
    assert as_dict(jobs.avg_strict(spark, golden), "avg_AverageTemperature") == STRICT_AVG
    assert as_dict(jobs.avg_zero_fill(spark, golden), "avg_AverageTemperature") == ZERO_FILL_AVG


def test_previews_are_subsets(spark, golden):
    rows = jobs.preview_max_zero_fill(spark, golden, n=3).collect()
    assert len(rows) == 3 and len({(r[0], r[1]) for r in rows}) == 3
    assert all(ZERO_FILL_MAX[(r[0], r[1])] == r[2] for r in rows)
    everything = jobs.preview_avg_zero_fill(spark, golden).collect()
    assert {(r[0], r[1]): r[2] for r in everything} == ZERO_FILL_AVG


def test_row_readers(spark, golden):
    strict = policies.strict_readings(spark, golden)
    assert strict.count() == len(GOLDEN) - 1
    lenient = policies.lenient_readings(spark, golden, LENIENT_COLUMNS)
    assert lenient.columns == list(LENIENT_COLUMNS)
    header = lenient.where(F.col("city") == "City").collect()
    assert len(header) == 1 and header[0]["avg_temp"] is None and header[0]["dt"] == "dt"
    split = policies.split_readings(spark, golden).collect()
    port = [r for r in split if r["City"] == '"Port'][0]
    assert (port["Country"], port["Latitude"], port["Longitude"]) == (' East"', "Sudland", "5.63S")
    quoted = policies.quoted_lines(spark, golden).collect()
    assert sum(1 for r in quoted if r["City"] == "Port, East") == 1
    present = policies.present_readings(spark, golden).collect()
    assert len(present) == 7 and all(r["AverageTemperature"] for r in present)


def test_records_shape(spark, golden):
    recs = policies.zero_fill_records(spark, golden)
    assert recs.columns == sorted(recs.columns)
    assert recs.schema["averageTemperature"].nullable is False
    assert recs.where(F.col("city") == "Blankton").first()["averageTemperature"] == 0.0


def test_policy_comparison(spark, golden):
    rows = {(r["City"], r["Country"]): r for r in jobs.policy_comparison(spark, golden).collect()}
    assert set(rows) == set(STRICT_MAX) | set(LENIENT_MAX) | set(ZERO_FILL_MAX)
    frost = rows[("Frostby", "Norland")]
    assert (frost.max_strict, frost.max_lenient, frost.max_zero_fill, frost.max_drop_missing) == (-12.25, -12.25, 0.0, -12.25)
    header = rows[("City", "Country")]
    assert (header.max_strict, header.max_lenient, header.max_zero_fill, header.max_drop_missing) == (None, None, 0.0, None)


def test_policy_disagreements(spark, golden):
    keys = {(r["City"], r["Country"]) for r in jobs.policy_disagreements(spark, golden).collect()}
    assert keys == {("Frostby", "Norland"), ("Blankton", "Norland"), ("Port, East", "Sudland"), ('"Port', ' East"'), ("City", "Country")}


def test_policy_comparison_matches_composed_jobs(spark, golden, workdir):
    fused = jobs.policy_comparison(spark, golden)
    composed = jobs.policy_comparison_composed(spark, golden)
    assert fused.columns == composed.columns
    assert sorted(map(tuple, fused.collect()), key=repr) == sorted(map(tuple, composed.collect()), key=repr)


def test_max_lenient_sees_files_that_came_since(spark, workdir):
    from rows_and_files import write_file

    folder = os.path.join(workdir, "in")
    for run, value in enumerate(("1.0", "2.0")):
        write_file(folder, f"{run}.csv", [f"1900-01-01,{value},0.1,A,B,1N,1E"])
        result = jobs.max_lenient(spark, folder, os.path.join(workdir, f"out{run}"))
        assert [row["max_AverageTemperature"] for row in result.collect()] == [float(value)]


def test_csv_output_keeps_empty_and_missing_keys_apart(spark, workdir):
    from isotherm.sinks import read_csv_output, write_csv

    rows = spark.createDataFrame([("", "X", 1.0), (None, "X", 2.0), ("A", "", None)], "City STRING, Country STRING, m DOUBLE")
    write_csv(rows, os.path.join(workdir, "out"))
    assert set(map(tuple, read_csv_output(spark, os.path.join(workdir, "out"), rows.schema).collect())) == set(map(tuple, rows.collect()))
