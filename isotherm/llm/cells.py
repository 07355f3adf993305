"""Similarity joins on cells: rows that may match share a cell and are compared inside tasks.

A join deals rows (cell, member, home) out by cell. Each pair of a home row and another row of its
cell is compared where it lies; a task returns only as many links as connect what it found, so a
group of n copies costs n links and never all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.tables import broadcast_up_to, shuffle_partitions, stored

#: Rows of one cell that are compared in one task; larger cells are split into blocks.
MOST_IN_TASK = 4096
#: Links that a task holds before it reduces them.
MOST_LINKS = 1_000_000


def in_blocks(rows: DataFrame) -> DataFrame:
    """Add ``block`` to ``rows``, splitting each cell of over ``MOST_IN_TASK`` rows.

    The members of a large cell are dealt into blocks, and each pair of blocks becomes a block of
    its own, so every pair of rows still meets. ``rows`` is read twice.
    """
    sizes = rows.groupBy("cell").agg(F.count("*").alias("size")).where(F.col("size") > MOST_IN_TASK)
    large = stored(sizes.select("cell", F.ceil(F.col("size") / MOST_IN_TASK).cast("int").alias("blocks")), "large-cells")
    if large.isEmpty():
        return rows.withColumn("block", F.lit(0).cast("long"))
    own = F.pmod(F.xxhash64("member"), F.col("blocks"))
    split = rows.join(broadcast_up_to(large, 100_000), "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    split = split.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    block = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    return split.withColumn("block", block.cast("long")).drop("blocks", "own", "other")


def dealt(blocked: DataFrame) -> DataFrame:
    """Bring the rows of each block of a cell together."""
    return blocked.repartition(shuffle_partitions(blocked.sparkSession), "cell", "block")


def gathered(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """The rows of a task in order of cell and block, home rows first; None without rows."""
    found = [batch for batch in batches if batch.num_rows]
    if not found:
        return None
    table = pa.Table.from_batches(found)
    order = np.lexsort([~table["home"].to_numpy(), table["block"].to_numpy(), table["cell"].to_numpy()])
    return table.take(pa.array(order))


def pairs_in_cells(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs to compare, each of a home row and a later row of its cell."""
    cell, block = table["cell"].to_numpy(), table["block"].to_numpy()
    starts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (block[1:] != block[:-1])])
    ends = np.repeat(np.r_[starts[1:], len(cell)], np.diff(np.r_[starts, len(cell)]))
    left, step = np.flatnonzero(table["home"].to_numpy()), 1
    while len(left := left[left + step < ends[left]]):
        yield left, left + step
        step += 1


def connecting(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each node to the smallest one it can reach: as connected as the given links, but few."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    lowest = np.arange(len(nodes))
    while True:
        new, low = lowest.copy(), np.minimum(lowest[a], lowest[b])
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, lowest):
            break
        lowest = new
    linked = lowest != np.arange(len(nodes))
    return nodes[linked], nodes[lowest[linked]]


def links_in_cells(table: pa.Table, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.RecordBatch:
    """(left, right) links that connect the members of all pairs for which ``linked`` holds."""
    member = table["member"].to_numpy()
    left, right, held = [], [], 0
    for i, j in pairs_in_cells(table):
        differ = member[i] != member[j]
        i, j = i[differ], j[differ]
        true = linked(i, j)
        left.append(member[i[true]])
        right.append(member[j[true]])
        held += len(left[-1])
        if held > MOST_LINKS:
            a, b = connecting(np.concatenate(left), np.concatenate(right))
            left, right, held = [a], [b], 0
    none = np.empty(0, np.int64)
    a, b = connecting(np.concatenate([none, *left]), np.concatenate([none, *right]))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["left", "right"])
