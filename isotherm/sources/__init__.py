"""Readers for by-city CSV files, as typed CSV or as raw text lines."""

from isotherm.sources.csv import (
    CSV_QUOTING,
    read_csv_checked,
    read_csv_headerless,
    read_csv_permissive,
    read_csv_strict,
)
from isotherm.sources.text import number_selected_lines, read_lines, read_positioned_lines

__all__ = [
    "CSV_QUOTING",
    "number_selected_lines",
    "read_csv_checked",
    "read_csv_headerless",
    "read_csv_permissive",
    "read_csv_strict",
    "read_lines",
    "read_positioned_lines",
]
