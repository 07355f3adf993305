"""Helpers of the tests: small input files and comparable rows."""

from __future__ import annotations

import math
import os
from collections import Counter


def write_file(folder: str, name: str, lines: list[str]) -> str:
    """Write ``lines`` as one UTF-8 file with a line end after each line."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + "\n" for line in lines))
    return path


def norm(value):
    """Comparable form of a collected value: floats rounded, NaN named, bags sorted."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(sorted((norm(v) for v in value), key=repr))
    return value


def bag(rows) -> Counter:
    """Multiset of normalised rows."""
    return Counter(tuple(norm(v) for v in row) for row in rows)
