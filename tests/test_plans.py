"""Physical plans: one shuffle, partial aggregation before it, pushed-down columns, no Python."""

from __future__ import annotations

import os

import pytest

from isotherm.plans import jobs, typed

from rows_and_files import write_file
from fixtures import GOLDEN


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def golden(workdir):
    folder = os.path.join(workdir, "in")
    write_file(folder, "cities.csv", GOLDEN)
    return folder


@pytest.mark.parametrize(
    "job",
    [
        jobs.strict_maxima,
        jobs.permissive_maxima,
        jobs.zero_fill_maxima,
        jobs.drop_missing_maxima,
        jobs.lenient_maxima,
        jobs.strict_means,
        jobs.policy_comparison,
        jobs.policy_disagreements,
    ],
)
def test_single_shuffle_with_partial_aggregate(spark, golden, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(job(spark, golden))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_typed_scan_reads_only_needed_columns(spark, data_dir):
    df = typed.max_typed(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<AverageTemperature:double,City:string,Country:string>" in text


def test_strict_scan_keeps_every_field_checked(spark, golden):
    # A made-up ragged line must fail even though only three columns are read.
    bad = os.path.join(os.path.dirname(golden), "bad")
    write_file(bad, "one.csv", [GOLDEN[0], "d,1.5,u,X,Y,1N,1E,extra"])
    with pytest.raises(Exception):
        jobs.strict_maxima(spark, bad).collect()
