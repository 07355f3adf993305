"""Vectors compressed to one code per part, with the nearest codes looked up by grid cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.tables import broadcast_up_to, stored

#: Steps per unit: components are rounded down to whole steps.
STEPS = 256
#: Largest component in steps, so that squared distances fit in 64 bits.
LARGEST = 2**28
#: Cells whose entries are remembered.
MOST_CELLS = 100_000


class CellSearch:
    """Nearest entries of one codebook, where each cell of a grid remembers which entries can be nearest in it.

    An entry is out if another one is nearer everywhere in the cell: if the least distance between it
    and the cell's box is more than the greatest distance between the other one and the box.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.shift = max(0, int(entries.std()).bit_length() - 1) if entries.size else 0
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.order, self.count = np.empty((0, len(self.entries)), np.int64), np.empty(0, np.int64)

    def _learn(self, cells: np.ndarray) -> None:
        """Add cells: their entries, those that can be nearest first, in ascending order."""
        low = (cells << self.shift)[:, None, :]
        high = low + (1 << self.shift) - 1
        outside = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        farthest = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        possible = (outside**2).sum(2) <= (farthest**2).sum(2).min(1)[:, None]
        self.rows |= {cell.tobytes(): len(self.count) + i for i, cell in enumerate(cells)}
        self.order = np.r_[self.order, np.argsort(~possible, axis=1, kind="stable")]
        self.count = np.r_[self.count, possible.sum(1)]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, squared distance) of each part's nearest entry; of equally near ones the first."""
        cells, cell = np.unique(parts >> self.shift, axis=0, return_inverse=True)
        if len(self.rows) + len(cells) > MOST_CELLS:
            self._forget()
        new = [i for i, key in enumerate(cells) if key.tobytes() not in self.rows]
        if new:
            self._learn(cells[new])
        row = np.array([self.rows[key.tobytes()] for key in cells], np.int64)[cell.ravel()]
        index, error, width = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64), 1
        count = self.count[row]
        while width < 2 * len(self.entries):
            at = np.flatnonzero((count <= width) & (count > width // 2))
            tried = self.order[row[at], :width]
            distance = ((parts[at][:, None, :] - self.entries[tried]) ** 2).sum(2)
            best = distance.argmin(1)
            index[at], error[at] = tried[np.arange(len(at)), best], distance[np.arange(len(at)), best]
            width *= 2
        return index, error


def _steps(vectors: pa.Array) -> np.ndarray:
    """Whole vectors as rows of integer steps."""
    steps = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * STEPS)
    if len(steps) and np.abs(steps).max() >= LARGEST:
        raise ValueError(f"a component is beyond {LARGEST // STEPS}")
    return steps.astype(np.int64).reshape(len(vectors), len(steps) // max(len(vectors), 1))


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """(codes, codebooks): each row's nearest codebook entry for each of ``parts`` equal parts of its vector.

    ``vectors`` has vec_id, vector and label. Rows whose vector is null or holds a null, NaN or infinite
    component are left out; the others must have one length, a multiple of ``parts``. Codebooks start as
    the vectors with the smallest ids, at most ``entries``, and are moved ``rounds`` times to the mean of
    what they stand for, rounded down; entries that stand for nothing stay. Repeated rows count as often
    as they occur. ``codes`` has vec_id, label, ``code`` (an index per part) and ``error``, the squared
    distance in steps. Only codebooks and their sums, never vectors, go through the driver.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.select("vec_id", "vector", "label").where(F.col("vector").isNotNull() & finite)
    first = kept.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    start = _steps(first)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components do not divide into {parts} parts")
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2) if len(start) else np.empty((parts, 0, 0), np.int64)

    def assigned(batch: pa.RecordBatch, searches: list[CellSearch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        whole = _steps(batch.column("vector")).reshape(batch.num_rows, parts, -1)
        return ((whole[:, i], *search.nearest(whole[:, i])) for i, search in enumerate(searches))

    def sums(books: np.ndarray) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches, total = [CellSearch(book) for book in books], np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                if batch.num_rows:
                    for i, (part, index, _) in enumerate(assigned(batch, searches)):
                        np.add.at(total[i], index, np.c_[part, np.ones(len(part), np.int64)])
            at = np.flatnonzero(total[..., -1].ravel())
            rows = total.reshape(-1, total.shape[2])[at]
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(list(rows), pa.list_(pa.int64()))], ["entry", "sums"])

        totals = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(books.shape[2] + 1)]
        return kept.select("vector").mapInArrow(add, "entry long, sums array<long>").groupBy("entry").agg(*totals)

    for _ in range(rounds if len(start) else 0):
        moved = books.reshape(-1, books.shape[2]).copy()
        for entry, *total, count in sums(books).collect():
            moved[entry] = [value // count for value in total]
        books = moved.reshape(books.shape)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [CellSearch(book) for book in books]
        for batch in batches:
            if batch.num_rows:
                found = [(index, error) for _, index, error in assigned(batch, searches)]
                code = np.stack([index for index, _ in found], axis=1).astype(np.int32)
                columns = [pa.array(list(code), pa.list_(pa.int32())), pa.array(sum(error for _, error in found))]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *columns], ["vec_id", "label", "code", "error"])

    kinds = [f"{name} {kept.schema[name].dataType.simpleString()}" for name in ("vec_id", "label")]
    return kept.mapInArrow(encode, f"{', '.join(kinds)}, code array<int>, error long"), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all rows with the same label; rows without one belong together."""
    codes = stored(codes, "vector-codes").withColumns({"_known": F.col("label").isNotNull(), "_label": F.coalesce("label", F.lit(0))})
    totals = codes.groupBy("_known", "_label").agg(F.sum("error").alias("label_error"))
    return codes.join(broadcast_up_to(totals, 100_000), ["_known", "_label"]).drop("_known", "_label")
