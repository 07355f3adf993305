"""Field counting, the strict line verdict, and line numbers across file splits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from isotherm.functions import csv_field_count, is_blank, split_literal, tuple_text
from isotherm.operators import check_lines
from isotherm.plans import jobs
from isotherm.schema import HEADER
from isotherm.sources import number_selected_lines, read_positioned_lines

from rows_and_files import write_file

# Made-up upload lines for the tests, one quirk each.
LINES = [
    (0, HEADER, 7, True, False),
    (1, "1900-01-01,1.5,0.5,A,B,1N,1E", 7, False, True),
    (2, "1900-01-01,,0.5,A,B,1N,1E", 7, False, True),
    (3, "1900-01-01, 2.5 ,0.5,A,B,1N,1E", 7, False, True),
    (4, "1900-01-01,abc,0.5,A,B,1N,1E", 7, False, False),
    (5, "1900-01-01, ,0.5,A,B,1N,1E", 7, False, False),
    (6, "1900-01-01,1.5,0.5,A,B", 5, False, False),
    (7, "1900-01-01,1.5,0.5,A,B,1N,1E,x", 8, False, False),
    (8, '1900-01-01,1.5,0.5,"A ""q"", B",C,1N,1E', 7, False, True),
    (9, "1900-01-01,1.5,0.5,A,B,,", 7, False, True),
    (10, HEADER, 7, False, False),
    (11, "", 0, False, False),
    (12, '1900-01-01,1.5,0.5,"A, B","C, D",1N,1E', 7, False, True),
    (13, '1900-01-01,1.5,0.5,12"C,B,1N,1E', 7, False, True),
]


def test_check_lines(spark):
    rows = [(i, "up.csv", i, value) for i, value, *_ in LINES]
    df = spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING")
    got = {r["line_id"]: (r["field_count"], r["is_header"], r["accepted"]) for r in check_lines(df).collect()}
    assert got == {i: (n, h, a) for i, _, n, h, a in LINES}


def test_expressions(spark):
    df = spark.createDataFrame([("a,b,,",), ("",), (",,,",), (" \t",), ('"x,y",z',)], "v STRING")
    rows = df.select(
        split_literal("v").alias("s"), csv_field_count("v").alias("n"), is_blank("v").alias("b")
    ).collect()
    assert [r["s"] for r in rows] == [["a", "b"], [""], [""], [" \t"], ['"x', 'y"', "z"]]
    assert [r["n"] for r in rows] == [4, 0, 4, 1, 2]
    assert [r["b"] for r in rows] == [False, True, False, True, False]
    assert spark.createDataFrame([(" \u2028",)], "v STRING").select(is_blank("v")).first()[0] is False
    t = spark.createDataFrame([("a", None)], "x STRING, y STRING").select(tuple_text("x", "y")).first()[0]
    assert t == "(a,)"


def test_line_numbers_across_splits(spark, workdir):
    # A made-up large file with a bad line every 97 lines, and a small one.
    folder = os.path.join(workdir, "in")
    lines = [HEADER] + [f"1900-01-01,{i}.5,0.5,City{i % 7},Land,1N,1E" if i % 97 else f"bad line {i}" for i in range(1, 3000)]
    write_file(folder, "big.csv", lines)
    write_file(folder, "small.csv", [HEADER, "bad line here", "1900-01-01,1.5,0.5,A,B,1N,1E"])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        positioned = read_positioned_lines(spark, folder)
        assert positioned.select("block_start").distinct().count() > 5
        got = number_selected_lines(positioned, F.col("value").startswith("bad")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("big.csv", i, f"bad line {i}") for i in range(1, 3000) if i % 97 == 0} | {("small.csv", 1, "bad line here")}
    assert {(r["file_name"], r["line_no"], r["value"]) for r in got} == want


def test_quarantine(spark, workdir):
    # Made-up uploads: the quirky lines above, and a file with one bad measure.
    folder = os.path.join(workdir, "in")
    write_file(folder, "a.csv", [HEADER] + [v for _, v, *_ in LINES[1:]])
    write_file(folder, "b.csv", [HEADER, "1900-01-01,9.5,0.5,A,B,1N,1E", "1900-01-01,x,0.5,A,B,1N,1E"])
    out, quarantine = os.path.join(workdir, "out"), os.path.join(workdir, "q")
    result = {(r[0], r[1]): r[2] for r in jobs.max_strict_quarantine(spark, folder, out, quarantine).collect()}
    assert result == {("A", "B"): 9.5, ('A "q", B', "C"): 1.5, ("A, B", "C, D"): 1.5, ('12"C', "B"): 1.5}
    rejected = spark.read.json(quarantine).select("file_name", "line_no", "value").collect()
    want = {("a.csv", i, v) for i, v, _, h, a in LINES[1:] if not a} | {("b.csv", 2, "1900-01-01,x,0.5,A,B,1N,1E")}
    assert {(r[0], r[1], r[2]) for r in rejected} == want


def test_quarantine_refuses_existing_output(spark, workdir):
    folder = os.path.join(workdir, "in")
    write_file(folder, "a.csv", [HEADER, "1900-01-01,1.5,0.5,A,B,1N,1E"])
    os.makedirs(os.path.join(workdir, "q"))
    with pytest.raises(Exception, match="already exists"):
        jobs.max_strict_quarantine(spark, folder, os.path.join(workdir, "out"), os.path.join(workdir, "q"))


def test_verdict_agrees_with_the_strict_csv_read(spark, workdir):
    # Made-up measures in forms a fast path could get wrong; dt numbers the lines.
    measures = ["1.5", "-0.0", "007.5", "1.", "+1.5", ".5", "1e3", "1.5f", "NaN", "Inf", "-Inf", "inf",
                "--1", "1.2.3", " 1.5", "1.5 ", "", "0x1p3", "١٢", "1,5", "1.5\u2028"]
    lines = [f"d{i},{m},0.5,A,B,1N,1E" for i, m in enumerate(measures)]
    lines += ['d100,"1.5",0.5,A,B,1N,1E', 'd101,"",0.5,"A, x",B,1N,1E', "d102,1.5,0.5,A,B,1N", 'd103,1.5,"0,5",A,B,1N,1E']
    folder = os.path.join(workdir, "in")
    write_file(folder, "a.csv", [HEADER] + lines)
    from isotherm.sources import read_csv_checked

    read_ok = {r["dt"] for r in read_csv_checked(spark, folder).collect()}
    stored = spark.createDataFrame([(i, "a.csv", i + 1, v) for i, v in enumerate(lines)], "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING")
    verdicts = {lines[r["line_id"]].split(",")[0] for r in check_lines(stored).collect() if r["accepted"]}
    assert verdicts == read_ok
