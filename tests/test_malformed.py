"""Each ingestion policy on one malformed or boundary line: the value it gives or the error it raises."""

from __future__ import annotations

import os

import pytest

from isotherm.plans import jobs
from isotherm.schema import HEADER

from rows_and_files import write_file
from fixtures import MALFORMED

POLICIES = {
    "strict": jobs.strict_maxima,
    "permissive": jobs.permissive_maxima,
    "lenient": lambda spark, path: jobs.lenient_maxima(spark, path).selectExpr("group.City", "group.Country", "max_AverageTemperature"),
    "zero_fill": jobs.zero_fill_maxima,
    "drop_missing": jobs.drop_missing_maxima,
}


@pytest.mark.parametrize("case", sorted(MALFORMED))
@pytest.mark.parametrize("policy", sorted(POLICIES))
def test_policy_on_line(spark, workdir, case, policy):
    line, expected = MALFORMED[case]
    folder = os.path.join(workdir, "in")
    write_file(folder, "one.csv", [HEADER, line])
    result = POLICIES[policy](spark, folder)
    want = expected[policy]
    if want == "error":
        with pytest.raises(Exception):
            result.collect()
        return
    got = {(r[0], r[1]): r[2] for r in result.collect()}
    assert got[("X", "Y")] == want


def test_strict_error_leaves_no_output(spark, workdir):
    # A made-up file whose second data line is deliberately malformed.
    folder = os.path.join(workdir, "in")
    write_file(folder, "one.csv", [HEADER, "d,1.5,u,X,Y,1N,1E", "d,abc,u,X,Y,1N,1E"])
    out = os.path.join(workdir, "out")
    with pytest.raises(Exception):
        jobs.max_strict(spark, folder, out)
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))
    assert not any(name.startswith("part-") for name in (os.listdir(out) if os.path.isdir(out) else []))


def test_header_only_file(spark, workdir):
    folder = os.path.join(workdir, "in")
    write_file(folder, "one.csv", [HEADER])
    assert jobs.strict_maxima(spark, folder).count() == 0
    assert jobs.drop_missing_maxima(spark, folder).count() == 0
    assert {(r[0], r[1]): r[2] for r in jobs.zero_fill_maxima(spark, folder).collect()} == {("City", "Country"): 0.0}


def test_empty_city_and_doubled_quotes(spark, workdir):
    # Made-up lines: an empty city, and a city holding doubled quotes and a comma.
    folder = os.path.join(workdir, "in")
    write_file(folder, "one.csv", [HEADER, "d,1.5,u,,Y,1N,1E", 'd,2.5,u,"A ""B"", C",Y,1N,1E'])
    strict = {(r[0], r[1]): r[2] for r in jobs.strict_maxima(spark, folder).collect()}
    assert strict == {(None, "Y"): 1.5, ('A "B", C', "Y"): 2.5}
    zero = {(r[0], r[1]): r[2] for r in jobs.zero_fill_maxima(spark, folder).collect()}
    assert zero[("", "Y")] == 1.5 and zero[('"A ""B""', ' C"')] == 2.5


@pytest.mark.parametrize("case", sorted(MALFORMED))
def test_policy_comparison_fails_or_agrees(spark, workdir, case):
    line, expected = MALFORMED[case]
    folder = os.path.join(workdir, "in")
    write_file(folder, "one.csv", [HEADER, line])
    fused = jobs.policy_comparison(spark, folder)
    if "error" in expected.values():
        with pytest.raises(Exception):
            fused.collect()
        return
    row = {(r[0], r[1]): r for r in fused.collect()}[("X", "Y")]
    assert (row.max_strict, row.max_lenient, row.max_zero_fill, row.max_drop_missing) == tuple(
        expected[p] for p in ("strict", "lenient", "zero_fill", "drop_missing")
    )
