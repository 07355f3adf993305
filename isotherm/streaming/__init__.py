"""Structured Streaming jobs over arriving by-city files."""

from isotherm.streaming.jobs import (
    keep_max_current,
    REJECTED_SCHEMA,
    max_merge_upsert,
    max_strict_quarantine_stream,
    max_strict_stream,
    positioned_line_stream,
    max_zero_fill_stream,
    strict_file_stream,
    upsert_batches,
    zero_fill_line_stream,
)
from isotherm.streaming.monthly_means import live_monthly_means

__all__ = [
    "REJECTED_SCHEMA",
    "keep_max_current",
    "live_monthly_means",
    "max_strict_quarantine_stream",
    "positioned_line_stream",
    "max_merge_upsert",
    "max_strict_stream",
    "max_zero_fill_stream",
    "strict_file_stream",
    "upsert_batches",
    "zero_fill_line_stream",
]
