"""Streaming jobs: files arriving over several triggers and restarts give the batch result."""

from __future__ import annotations

import os

import pytest

from isotherm.plans import jobs
from isotherm.schema import HEADER
from isotherm.sinks import MaxTable
from isotherm.streaming import max_merge_upsert, max_strict_stream, max_zero_fill_stream

from rows_and_files import write_file
from fixtures import GOLDEN

# Made-up by-city files that arrive one after another.
ARRIVALS = [
    ("a.csv", GOLDEN),
    ("b.csv", [HEADER, "1901-01-01,40.5,0.1,Frostby,Norland,69.92N,88.83E", "1901-02-01,,,Newtown,Norland,1N,1E"]),
    ("c.csv", [HEADER, "1901-01-01,-1.0,0.1,Blankton,Norland,66.00N,20.00E", '1901-01-01,30.0,0.1,"Port, East",Sudland,5.63S,3.23W']),
    ("d.csv", [HEADER, "1901-03-01,5.0,0.1,Århus,Denmark,57.05N,10.33E"]),
]


def as_dict(df):
    return {(r[0], r[1]): r[2] for r in df.collect()}


@pytest.mark.parametrize(
    "stream, batch",
    [
        (max_strict_stream, jobs.strict_maxima),
        (max_zero_fill_stream, jobs.zero_fill_maxima),
        (max_merge_upsert, jobs.strict_maxima),
    ],
)
def test_restarts_count_each_file_once(spark, workdir, stream, batch):
    arrivals, table, checkpoint = (os.path.join(workdir, n) for n in ("in", "table", "ckpt"))
    everything = os.path.join(workdir, "all")
    for name, lines in ARRIVALS:
        write_file(everything, name, lines)
    write_file(arrivals, *ARRIVALS[0])
    stream(spark, arrivals, table, checkpoint, max_files_per_trigger=1)
    for name, lines in ARRIVALS[1:3]:
        write_file(arrivals, name, lines)
    stream(spark, arrivals, table, checkpoint, max_files_per_trigger=1)
    # A restart with nothing new changes nothing.
    stream(spark, arrivals, table, checkpoint)
    write_file(arrivals, *ARRIVALS[3])
    result = stream(spark, arrivals, table, checkpoint)
    assert as_dict(result) == as_dict(batch(spark, everything))


def test_malformed_line_fails_the_stream(spark, workdir):
    arrivals, table, checkpoint = (os.path.join(workdir, n) for n in ("in", "table", "ckpt"))
    write_file(arrivals, *ARRIVALS[0])
    max_strict_stream(spark, arrivals, table, checkpoint)
    write_file(arrivals, "bad.csv", [HEADER, "1901-01-01,hot,0.1,Frostby,Norland,1N,1E"])
    with pytest.raises(Exception):
        max_strict_stream(spark, arrivals, table, checkpoint)
    kept = MaxTable(spark, table, ["City", "Country"], "max_AverageTemperature").read()
    assert as_dict(kept) == as_dict(jobs.strict_maxima(spark, os.path.join(arrivals, "a.csv")))


def test_stateful_variant_gives_the_same_table(spark, workdir):
    from isotherm.streaming import keep_max_current, strict_file_stream

    arrivals, checkpoint = os.path.join(workdir, "in"), os.path.join(workdir, "ckpt")
    for name, lines in ARRIVALS:
        write_file(arrivals, name, lines)
    table = MaxTable(spark, os.path.join(workdir, "table"), ["City", "Country"], "max_AverageTemperature")
    keep_max_current(strict_file_stream(spark, arrivals, 2), table, checkpoint).awaitTermination()
    assert as_dict(table.read()) == as_dict(jobs.strict_maxima(spark, arrivals))


def test_quarantine_stream_sets_rejected_lines_aside(spark, workdir):
    from isotherm.sinks import BatchLog
    from isotherm.streaming import REJECTED_SCHEMA, max_strict_quarantine_stream

    # Made-up uploads arriving in two waves, with bad lines in both.
    uploads = [
        ("u1.csv", [HEADER, "1900-01-01,1.5,0.5,A,B,1N,1E", "1900-01-01,abc,0.5,A,B,1N,1E", "1900-01-01,2.5,0.5,A,B"]),
        ("u2.csv", [HEADER, '1900-01-01,,0.5,"C, D",E,1N,1E', HEADER]),
        ("u3.csv", [HEADER, "1900-01-01,9.5,0.5,A,B,1N,1E", "1900-01-01, ,0.5,C,E,1N,1E"]),
    ]
    arrivals, table, quarantine, checkpoint = (os.path.join(workdir, n) for n in ("in", "table", "q", "ckpt"))
    everything = os.path.join(workdir, "all")
    for name, lines in uploads:
        write_file(everything, name, lines)
    for name, lines in uploads[:2]:
        write_file(arrivals, name, lines)
    max_strict_quarantine_stream(spark, arrivals, table, quarantine, checkpoint, max_files_per_trigger=1)
    write_file(arrivals, *uploads[2])
    result = max_strict_quarantine_stream(spark, arrivals, table, quarantine, checkpoint)
    batch = jobs.max_strict_quarantine(spark, everything, os.path.join(workdir, "out"), os.path.join(workdir, "bq"))
    assert as_dict(result) == as_dict(batch) == {("A", "B"): 9.5, ("C, D", "E"): None}
    rejected = BatchLog(spark, quarantine).read(REJECTED_SCHEMA).select("file_name", "line_no", "value").collect()
    assert sorted(map(tuple, rejected)) == sorted(
        [
            ("u1.csv", 2, "1900-01-01,abc,0.5,A,B,1N,1E"),
            ("u1.csv", 3, "1900-01-01,2.5,0.5,A,B"),
            ("u2.csv", 2, HEADER),
            ("u3.csv", 2, "1900-01-01, ,0.5,C,E,1N,1E"),
        ]
    )


def test_batch_log_writes_a_batch_once(spark, workdir):
    from isotherm.sinks import BatchLog

    log = BatchLog(spark, os.path.join(workdir, "log"))
    rows = spark.createDataFrame([("a", 1)], "v STRING, n INT")
    log.write(rows, 0)
    log.write(rows, 0)
    log.write(rows.selectExpr("'b' AS v", "2 AS n"), 1)
    assert sorted(map(tuple, log.read(rows.schema).collect())) == [("a", 1), ("b", 2)]


def test_batch_log_keeps_the_batches_of_each_source(spark, workdir):
    from isotherm.sinks import BatchLog

    for source in ("one", "two", "one"):
        log = BatchLog(spark, os.path.join(workdir, "log"))
        log.write(spark.createDataFrame([(source,)], "v STRING"), 0, source)
    assert sorted(row.v for row in log.read(spark.createDataFrame([], "v STRING").schema).collect()) == ["one", "two"]


def test_old_files_and_a_second_checkpoint_count(spark, workdir):
    arrivals, table = os.path.join(workdir, "in"), os.path.join(workdir, "table")
    write_file(arrivals, *ARRIVALS[0])
    max_strict_stream(spark, arrivals, table, os.path.join(workdir, "first"))
    old = write_file(arrivals, *ARRIVALS[2])
    os.utime(old, (1_000_000_000, 1_000_000_000))
    expected = as_dict(jobs.strict_maxima(spark, arrivals))
    assert as_dict(max_strict_stream(spark, arrivals, table, os.path.join(workdir, "first"))) == expected
    more = os.path.join(workdir, "more")
    write_file(more, *ARRIVALS[3])
    result = as_dict(max_strict_stream(spark, more, table, os.path.join(workdir, "second")))
    assert result == expected | as_dict(jobs.strict_maxima(spark, more)) | {k: v for k, v in result.items() if k in expected}
    assert set(result) == set(expected) | set(as_dict(jobs.strict_maxima(spark, more)))
