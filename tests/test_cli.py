"""The command-line entry runs jobs by name with folder arguments."""

from __future__ import annotations

import os

import pytest

from isotherm import cli

from rows_and_files import write_file
from fixtures import GOLDEN, STRICT_MAX


def test_sink_job_and_result_job(spark, workdir):
    folder = os.path.join(workdir, "in")
    write_file(folder, "cities.csv", GOLDEN)
    result = cli.run(spark, cli.parse_args(["max_strict", "--input", folder, "--output", os.path.join(workdir, "out")]))
    assert {(r[0], r[1]): r[2] for r in result.collect()} == STRICT_MAX
    cli.run(spark, cli.parse_args(["policy_comparison", "--input", folder, "--output", os.path.join(workdir, "cmp")]))
    assert spark.read.json(os.path.join(workdir, "cmp")).count() == 8


def test_missing_argument_is_reported(spark, workdir):
    with pytest.raises(SystemExit, match="--output"):
        cli.run(spark, cli.parse_args(["max_strict", "--input", workdir]))


def test_stream_job(spark, workdir):
    folder = os.path.join(workdir, "in")
    write_file(folder, "cities.csv", GOLDEN)
    argv = ["max_strict_quarantine_stream", "--input", folder, "--table", os.path.join(workdir, "t")]
    argv += ["--quarantine", os.path.join(workdir, "q"), "--checkpoint", os.path.join(workdir, "c")]
    result = cli.run(spark, cli.parse_args(argv))
    assert {(r[0], r[1]): r[2] for r in result.collect()} == STRICT_MAX
