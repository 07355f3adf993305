"""Lines at the edge of what CSV allows, made up for the tests: odd quotes, blank and very wide lines, odd numbers."""

from __future__ import annotations

import os

import pytest

from isotherm.operators import parse_quoted_fields
from isotherm.plans import jobs, policies, typed
from isotherm.schema import HEADER, MEASURE
from isotherm.streaming import max_strict_quarantine_stream

from rows_and_files import write_file

ODD = ['d,1.5,u,"A, B" x,C,1N,1E', 'd,2.5,u,"A" x, y" z,C,1N,1E', 'd,3.5,u,"A, B,C,1N,1E', 'd,4.5,u,"A, B" ,C,1N,1E', "", "  ", "d,NaN,u,A,C,1N,1E", "d,1.5f,u,A,C,1N,1E", "d,-Inf,u,A,C,1N,1E"]
USED = {('"A, B" x', "C"): 1.5, ("A, B", "C"): 4.5}


def _folder(workdir):
    folder = os.path.join(workdir, "in")
    write_file(os.path.join(folder, "file_name=up a%3A1+2.csv"), "part-0.txt", [HEADER, *ODD])
    return folder


def test_every_line_is_either_used_or_set_aside(spark, workdir):
    result = jobs.max_strict_quarantine(spark, _folder(workdir), os.path.join(workdir, "out"), os.path.join(workdir, "q"))
    assert {(r[0], r[1]): r[2] for r in result.collect()} == USED
    rejected = spark.read.json(os.path.join(workdir, "q")).collect()
    assert {(r["file_name"], r["line_no"]) for r in rejected} == {("up a:1+2.csv", i) for i in (2, 3, 5, 6, 7, 8, 9)}


def test_stream_gives_the_same_and_skips_first_lines_that_are_no_header(spark, workdir):
    folder = _folder(workdir)
    write_file(folder, "plain.csv", ["d,99.5,u,A,C,1N,1E", "d,5.5,u,A,C,1N,1E"])
    paths = [os.path.join(workdir, name) for name in ("table", "q", "checkpoint")]
    result = max_strict_quarantine_stream(spark, folder, *paths)
    assert {(r[0], r[1]): r[2] for r in result.collect()} == {**USED, ("A", "C"): 5.5}


def test_headerless_read_keeps_blank_lines(spark, workdir):
    folder = os.path.join(workdir, "in")
    write_file(folder, "a.csv", ["", "d,1.5"])
    assert {tuple(r)[:2] for r in policies.lenient_readings(spark, folder).collect()} == {(None, None), ("d", 1.5)}


def test_permissive_read_keeps_blank_lines(spark, workdir):
    folder = os.path.join(workdir, "in")
    write_file(folder, "a.csv", [HEADER, "", "d,1.5,u,X,Y,1N,1E", "  "])
    assert {tuple(r)[:4] for r in policies.permissive_readings(spark, folder).collect()} == {(None,) * 4, ("  ", None, None, None), ("d", 1.5, "u", "X")}
    assert {tuple(r) for r in jobs.permissive_maxima(spark, folder).collect()} == {(None, None, None), ("X", "Y", 1.5)}


def test_very_wide_lines(spark, workdir):
    folder = os.path.join(workdir, "in")
    wide = "d,1.5,u,X,Y,1N,1E" + "," * 25_000
    write_file(folder, "a.csv", [HEADER, wide])
    for maxima in (jobs.permissive_maxima, jobs.drop_missing_maxima):
        assert [tuple(r) for r in maxima(spark, folder).collect()] == [("X", "Y", 1.5)]
    assert ("X", "Y", 1.5) in {(r[0][0], r[0][1], r[1]) for r in jobs.lenient_maxima(spark, folder).collect()}
    assert parse_quoted_fields(spark.createDataFrame([(wide,)], "value string")).first()["City"] == "X"


@pytest.mark.parametrize("number", ["NaN", "Inf", "-Infinity", "1.5f", "1d", "0x1p3"])
def test_only_decimal_numbers_count(spark, workdir, number):
    folder = os.path.join(workdir, "in")
    write_file(folder, "a.csv", [HEADER, f"d,{number},u,X,Y,1N,1E"])
    for strict in (jobs.strict_maxima, jobs.zero_fill_maxima, jobs.drop_missing_maxima):
        with pytest.raises(Exception, match=f"Malformed.*{number}"):
            strict(spark, folder).collect()
    assert [tuple(r) for r in jobs.permissive_maxima(spark, folder).collect()] == [("X", "Y", None)]


def test_typed_queries_by_hand(spark, workdir):
    schema = f"dt string, {MEASURE} double, City string, Country string"
    rows = [("2000-01-01", None, "A", "L"), ("2000-02-01", -4.0, "A", "L"), ("2000-03-01", -2.0, "B", "L"), ("2000-01-01", float("nan"), "C", "L")]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(workdir, "city_readings.parquet"))
    lines = [(0, "a.csv", 0, HEADER), (1, "a.csv", 1, "d,,u,A,L,1N,1E"), (2, "a.csv", 2, "d,x,u,A,L,1N,1E"), (3, "a.csv", 3, HEADER), (4, "b.csv", 0, HEADER)]
    for name in ("reading_lines", "bad_lines"):
        spark.createDataFrame(lines, "line_id long, file_name string, line_no long, value string").write.parquet(os.path.join(workdir, f"{name}.parquet"))
    assert {r[0]: r[2] for r in typed.max_zero_fill_typed(spark, workdir).where("City != 'C'").collect()} == {"A": 0.0, "B": -2.0}
    assert {r[0]: r[2] for r in typed.avg_zero_fill_typed(spark, workdir).where("City != 'C'").collect()} == {"A": -2.0, "B": -2.0}
    assert {r["line_id"] for r in typed.drop_header_lines(spark, workdir).collect()} == {1, 2}
    profile = {r["City"]: tuple(r)[2:] for r in typed.reading_profile(spark, workdir).where("City != 'C'").collect()}
    assert profile == {"A": (2, 1, 0, "2000-01-01", "2000-02-01", -4.0, 0.0), "B": (1, 0, 0, "2000-03-01", "2000-03-01", -2.0, -2.0)}
    assert {tuple(r) for r in typed.upload_report(spark, workdir).collect()} == {("a.csv", 4, 1, 2, 1, 1), ("b.csv", 1, 0, 0, 0, 0)}
