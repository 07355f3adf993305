"""Command-line entry for running a job with spark-submit.

    spark-submit isotherm/cli.py max_strict --input s3://bucket/readings/ --output s3://bucket/out/

File jobs take ``--input``; jobs with a sink take ``--output`` (and
``--quarantine`` for ``max_strict_quarantine``); streaming jobs take
``--table`` and ``--checkpoint`` (and ``--quarantine`` for
``max_strict_quarantine_stream``); table queries take ``--tables``. A job
without a sink of its own writes its result as JSON lines to ``--output``
when given, else prints up to 20 rows.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def _registry() -> dict[str, dict]:
    """Jobs by kind. Imported here so the module also runs as a plain file under spark-submit."""
    if __package__ in (None, ""):
        sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from isotherm.plans import jobs, policies, typed
    from isotherm.streaming import (
        max_merge_upsert,
        max_strict_quarantine_stream,
        max_strict_stream,
        max_zero_fill_stream,
    )

    return {
        "sink": {
            "max_strict": jobs.max_strict,
            "max_strict_csv": jobs.max_strict_csv,
            "max_permissive": jobs.max_permissive,
            "max_zero_fill": jobs.max_zero_fill,
            "max_zero_fill_csv": jobs.max_zero_fill_csv,
            "max_drop_missing": jobs.max_drop_missing,
            "max_records": jobs.max_records,
            "max_lenient": jobs.max_lenient,
        },
        "quarantine": {"max_strict_quarantine": jobs.max_strict_quarantine},
        "file": {
            "avg_strict": jobs.avg_strict,
            "avg_zero_fill": jobs.avg_zero_fill,
            "preview_max_zero_fill": jobs.preview_max_zero_fill,
            "preview_avg_zero_fill": jobs.preview_avg_zero_fill,
            "policy_comparison": jobs.policy_comparison,
            "policy_disagreements": jobs.policy_disagreements,
            "rejected_lines": jobs.rejected_lines,
            "lenient_groups": jobs.lenient_groups,
            "strict_readings": policies.strict_readings,
            "zero_fill_readings": policies.zero_fill_readings,
        },
        "quarantine_stream": {"max_strict_quarantine_stream": max_strict_quarantine_stream},
        "stream": {
            "max_strict_stream": max_strict_stream,
            "max_zero_fill_stream": max_zero_fill_stream,
            "max_merge_upsert": max_merge_upsert,
        },
        "table": {
            "max_typed": typed.max_typed,
            "avg_typed": typed.avg_typed,
            "max_zero_fill_typed": typed.max_zero_fill_typed,
            "avg_zero_fill_typed": typed.avg_zero_fill_typed,
            "max_nested_typed": typed.max_nested_typed,
            "reading_profile": typed.reading_profile,
            "upload_report": typed.upload_report,
            "check_uploaded_lines": typed.check_uploaded_lines,
            "drop_header_lines": typed.drop_header_lines,
        },
    }


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="isotherm", description="Run one isotherm job.")
    parser.add_argument("job", choices=sorted(name for kind in _registry().values() for name in kind))
    parser.add_argument("--input", help="file, folder or URI of by-city CSV files")
    parser.add_argument("--output", help="output folder (must not exist, except for max_records)")
    parser.add_argument("--quarantine", help="folder for rejected lines (quarantine jobs)")
    parser.add_argument("--table", help="keyed table folder (streaming jobs)")
    parser.add_argument("--checkpoint", help="checkpoint folder (streaming jobs)")
    parser.add_argument("--tables", help="folder of Parquet tables (table queries)")
    return parser.parse_args(argv)


def _need(args: argparse.Namespace, *names: str) -> None:
    missing = [f"--{n}" for n in names if getattr(args, n) is None]
    if missing:
        raise SystemExit(f"{args.job} needs {', '.join(missing)}")


def run(spark: SparkSession, args: argparse.Namespace):
    """Run the chosen job; returns its result DataFrame."""
    registry = _registry()
    if args.job in registry["sink"]:
        _need(args, "input", "output")
        return registry["sink"][args.job](spark, args.input, args.output)
    if args.job in registry["quarantine"]:
        _need(args, "input", "output", "quarantine")
        return registry["quarantine"][args.job](spark, args.input, args.output, args.quarantine)
    if args.job in registry["quarantine_stream"]:
        _need(args, "input", "table", "quarantine", "checkpoint")
        job = registry["quarantine_stream"][args.job]
        return job(spark, args.input, args.table, args.quarantine, args.checkpoint)
    if args.job in registry["stream"]:
        _need(args, "input", "table", "checkpoint")
        return registry["stream"][args.job](spark, args.input, args.table, args.checkpoint)
    if args.job in registry["file"]:
        _need(args, "input")
        result = registry["file"][args.job](spark, args.input)
    else:
        _need(args, "tables")
        result = registry["table"][args.job](spark, args.tables)
    if args.output is not None:
        from isotherm.sinks import write_json

        write_json(result, args.output)
    return result


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"isotherm-{args.job}").getOrCreate()
    result = run(spark, args)
    if args.output is None:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
