"""Best-fit packing of documents into sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.numbering import number_within
from isotherm.llm.tables import stored
from isotherm.llm.tokens import EncoderSource


def cut_documents(documents: DataFrame, source: EncoderSource, size: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of the pieces of each document (doc_id, text).

    Only documents of more than ``size`` tokens are cut; all pieces but the first are full. Null
    texts are empty: they have the end id alone.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = source.encoder()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.document(text.as_py())
                n_tokens = len(ids) // 4
                ends = range((n_tokens - 1) % size + 1, n_tokens + 1, size)
                for piece, end in enumerate(ends):
                    start = max(0, end - size)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _pair(left: np.ndarray, total: int) -> tuple[int, ...]:
    """Two available lengths with this sum, the longest first; none: ()."""
    longer = np.arange(total - 1, (total - 1) // 2, -1)
    fits = (left[longer] > 0) & (left[total - longer] > (longer * 2 == total))
    return (int(longer[fits.argmax()]), total - int(longer[fits.argmax()])) if fits.any() else ()


def _filling(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths that fill ``gap`` exactly; none: ()."""
    if left[gap]:
        return (gap,)
    if pair := _pair(left, gap):
        return pair
    for length in np.flatnonzero(left[:gap])[::-1]:
        left[length] -= 1
        pair = _pair(left, gap - int(length))
        left[length] += 1
        if pair:
            return (int(length), *pair)
    return ()


def packing_plan(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """(sequences, pieces of each length in every one of them) for ``counts`` of pieces by length.

    Starts with the longest piece left, looks up the lengths that complete the sequence exactly,
    and else adds the longest piece that fits and looks again. Each combination is used for as many
    sequences as the counts allow, so the plan's size depends on the lengths, not on the pieces.
    """
    left, size, plan = counts.copy(), len(counts) - 1, []
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        held, gap = Counter([longest]), size - longest
        left[longest] -= 1
        while gap:
            filling = _filling(left, gap)
            if not filling:
                fitting = np.flatnonzero(left[: gap + 1])
                if not len(fitting):
                    break
                filling = (int(fitting[-1]),)
            for length in filling:
                held[length] += 1
                left[length] -= 1
                gap -= length
        more = min(int(left[length]) // n for length, n in held.items())
        for length, n in held.items():
            left[length] -= more * n
        plan.append((more + 1, dict(held)))
    return plan


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length of 1 to ``size``).

    Sequences are filled without gaps from offset 0. Only the number of pieces of each length
    reaches the driver, at most ``size`` numbers; pieces take their places by their number among
    those of the same length. ``pieces`` is read several times and should be stored.
    """
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places, sequence = [[] for _ in counts], 0
    used = np.zeros_like(counts)
    for sequences, held in packing_plan(counts):
        offset = 0
        for length, n in held.items():
            places[length].append((used[length], sequence, n, offset))
            used[length] += sequences * n
            offset += length * n
        sequence += sequences
    tables, names = [np.array(found, np.int64).reshape(-1, 4) for found in places], pieces.columns

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence_id, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for value in np.unique(length):
                rows = np.flatnonzero(length == value)
                first, sequence, n, begin = tables[value][np.searchsorted(tables[value][:, 0], number[rows], "right") - 1].T
                sequence_id[rows] = sequence + (number[rows] - first) // n
                offset[rows] = begin + (number[rows] - first) % n * value
            columns = [*(batch.column(name) for name in names), pa.array(sequence_id), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return number_within(pieces, ["length"], ["doc_id", "piece"], "number").mapInArrow(placed, schema)


def pack_documents(documents: DataFrame, source: EncoderSource, size: int) -> DataFrame:
    """The pieces of all ``documents`` with their places in as few sequences of ``size`` tokens as possible."""
    return pack(stored(cut_documents(documents, source, size), "pieces"), size)
