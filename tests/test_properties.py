"""Generated inputs: results match a brute-force computation, whatever the row order or file split."""

from __future__ import annotations

import os
import random
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from isotherm.plans import jobs
from isotherm.schema import HEADER

from rows_and_files import write_file

# Made-up key parts; some need CSV quoting, one is an upper-case twin.
CITIES = ["Alpha", "alpha", "ALPHA", "Bé", "Ce, Dee", 'Quote "Q"', "x" * 120]
COUNTRIES = ["Norland", "Sud, Land", "Ost"]

reading = st.tuples(
    st.sampled_from(CITIES),
    st.sampled_from(COUNTRIES),
    st.one_of(st.none(), st.integers(min_value=-40000, max_value=40000).map(lambda v: v / 1000)),
)


def quote(field: str) -> str:
    return '"' + field.replace('"', '""') + '"' if ("," in field or '"' in field) else field


def to_line(city, country, temp) -> str:
    measure = "" if temp is None else f"{temp:.3f}"
    return f"1900-01-01,{measure},0.5,{quote(city)},{quote(country)},1.00N,2.00E"


def write_split(folder, readings, files, seed):
    shuffled = list(readings)
    random.Random(seed).shuffle(shuffled)
    for i in range(files):
        chunk = shuffled[i::files]
        write_file(folder, f"f{i}.csv", [HEADER] + [to_line(*r) for r in chunk])


def brute_max(readings, skip_missing_groups=False):
    out = {}
    for city, country, temp in readings:
        cur = out.get((city, country), None)
        if (city, country) not in out:
            out[(city, country)] = temp
        elif temp is not None and (cur is None or temp > cur):
            out[(city, country)] = temp
    return {k: v for k, v in out.items() if not (skip_missing_groups and v is None)}


def as_dict(df):
    return {(r[0], r[1]): r[2] for r in df.collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings=st.lists(reading, min_size=1, max_size=40), files=st.integers(1, 4), seed=st.integers(0, 1000))
def test_strict_and_drop_missing_match_brute_force(spark, tmp_path, readings, files, seed):
    folder = os.path.join(str(tmp_path), uuid.uuid4().hex)
    write_split(folder, readings, files, seed)
    assert as_dict(jobs.strict_maxima(spark, folder)) == brute_max(readings)
    assert as_dict(jobs.drop_missing_maxima(spark, folder)) == brute_max(readings, skip_missing_groups=True)
    lenient = jobs.lenient_maxima(spark, folder).selectExpr("group.City", "group.Country", "max_AverageTemperature")
    assert as_dict(lenient) == {**brute_max(readings), ("City", "Country"): None}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    readings=st.lists(st.tuples(st.sampled_from(["Alpha", "Bé", "x" * 120]), st.sampled_from(["Norland", "Ost"]), reading.map(lambda r: r[2])), min_size=1, max_size=40),
    files=st.integers(1, 4),
    seed=st.integers(0, 1000),
)
def test_zero_fill_matches_brute_force(spark, tmp_path, readings, files, seed):
    folder = os.path.join(str(tmp_path), uuid.uuid4().hex)
    write_split(folder, readings, files, seed)
    filled = [(c, k, 0.0 if t is None else t) for c, k, t in readings]
    want = {**brute_max(filled), ("City", "Country"): 0.0}
    assert as_dict(jobs.zero_fill_maxima(spark, folder)) == want
    means = {}
    for c, k, t in filled + [("City", "Country", 0.0)] * files:
        means.setdefault((c, k), []).append(t)
    got = as_dict(jobs.zero_fill_means(spark, folder))
    assert got.keys() == means.keys()
    assert all(abs(got[key] - sum(v) / len(v)) < 1e-9 for key, v in means.items())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    readings=st.lists(
        st.tuples(
            st.sampled_from(["Alpha", "alpha", "Bé", "x" * 120]),
            st.sampled_from(["Norland", "Ost"]),
            st.integers(min_value=-40000, max_value=40000).map(lambda v: v / 1000),
        ),
        min_size=1,
        max_size=40,
    ),
    files=st.integers(1, 3),
    seed=st.integers(0, 1000),
)
def test_policies_agree_on_clean_data(spark, tmp_path, readings, files, seed):
    # Clean made-up data: every reading present, no quotes or commas in the keys.
    folder = os.path.join(str(tmp_path), uuid.uuid4().hex)
    write_split(folder, readings, files, seed)
    rows = {(r[0], r[1]): r for r in jobs.policy_comparison(spark, folder).collect()}
    header = ("City", "Country")
    assert (rows[header].max_strict, rows[header].max_lenient, rows[header].max_zero_fill, rows[header].max_drop_missing) == (None, None, 0.0, None)
    want = brute_max(readings)
    assert set(rows) - {header} == set(want)
    for key, value in want.items():
        r = rows[key]
        assert r.max_strict == r.max_lenient == r.max_zero_fill == r.max_drop_missing == value


def csv_field(text: str, quoted: bool) -> str:
    return '"' + text.replace('"', '""') + '"' if quoted or "," in text or '"' in text else text


made_up_text = st.text(alphabet='ab1. ,"-', max_size=6)
measure_text = st.sampled_from(["", "1.5", "-2", "007.25", " 3.5 ", "abc", "1e3", "NaN", "--1", "1.2.3", ".5", "1,5", '4"'])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    lines=st.lists(
        st.tuples(
            st.lists(st.tuples(made_up_text, st.booleans()), min_size=4, max_size=8),
            measure_text,
            st.booleans(),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_line_verdict_matches_the_strict_csv_read(spark, tmp_path, lines):
    # Made-up lines: well-formed CSV quoting, random field counts and measure spellings.
    from isotherm.operators import check_lines
    from isotherm.sources import read_csv_checked

    texts = []
    for i, (rest, measure, quote_measure) in enumerate(lines):
        fields = [f"d{i}", csv_field(measure, quote_measure)] + [csv_field(t, q) for t, q in rest]
        texts.append(",".join(fields))
    folder = os.path.join(str(tmp_path), uuid.uuid4().hex)
    write_file(folder, "a.csv", [HEADER] + texts)
    read_ok = {r["dt"] for r in read_csv_checked(spark, folder).collect()}
    stored = spark.createDataFrame(
        [(i, "a.csv", i + 1, v) for i, v in enumerate(texts)], "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING"
    )
    verdict = {f"d{r['line_id']}" for r in check_lines(stored).collect() if r["accepted"]}
    assert verdict == read_ok
