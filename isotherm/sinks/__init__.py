"""Sinks: JSON lines, plain and tuple-rendering CSV, and a keyed table of maxima."""

from isotherm.sinks.batch_log import BatchLog
from isotherm.sinks.files import (
    read_csv_output,
    read_json_output,
    render_tuples,
    write_csv,
    write_csv_tuples,
    write_json,
    write_once,
)
from isotherm.sinks.keyed_table import KeyedTable, MaxTable

__all__ = [
    "BatchLog",
    "KeyedTable",
    "MaxTable",
    "read_csv_output",
    "read_json_output",
    "render_tuples",
    "write_csv",
    "write_csv_tuples",
    "write_json",
    "write_once",
]
