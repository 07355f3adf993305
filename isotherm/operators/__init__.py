"""DataFrame-to-DataFrame operators: parsing, typing, partitioning, aggregation, validation."""

from isotherm.operators.aggregate import (
    bag_max,
    group_avg,
    group_max,
    group_max_nested,
    group_rows,
    group_rows_chunked,
    group_values,
    preview,
)
from isotherm.operators.compare import differing, side_by_side
from isotherm.operators.parse import (
    apply_schema,
    cast_measure,
    drop_lines_containing,
    drop_missing,
    fill_missing_measure,
    parse_quoted_fields,
    project,
    split_fields,
    to_records,
)
from isotherm.operators.partition import repartition_by_keys, spread_output
from isotherm.operators.validate import check_lines, line_accepted, strict_parse_ok

__all__ = [
    "apply_schema",
    "bag_max",
    "cast_measure",
    "check_lines",
    "differing",
    "drop_lines_containing",
    "drop_missing",
    "fill_missing_measure",
    "group_avg",
    "group_max",
    "group_max_nested",
    "group_rows",
    "group_rows_chunked",
    "group_values",
    "line_accepted",
    "parse_quoted_fields",
    "preview",
    "project",
    "repartition_by_keys",
    "side_by_side",
    "split_fields",
    "spread_output",
    "strict_parse_ok",
    "to_records",
]
