"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked at few differing bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.cells import dealt, gathered, in_blocks, links_in_cells
from isotherm.llm.components import components
from isotherm.llm.tables import stored

#: Shingle hashes whose bits are counted at a time.
CHUNK = 65_536
#: The lower bit of each of the 32 two-bit segments of a fingerprint.
LOWER_BITS = np.uint64(0x5555555555555555)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """A bit is set if it is set in over half the XXH64 hashes of the text's shingles.

    A-Z are lower-cased, words stand between ASCII white space, repeated shingles count each time.
    Fewer words than a shingle are one shingle; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle + 1, 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, last, CHUNK):
        part = words[start : min(start + CHUNK, last) + shingle - 1]
        shingles = zip(*(part[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``documents`` with ``text`` replaced by its ``fingerprint``, a signed 64-bit number."""
    others = [column for column in documents.columns if column != "text"]

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found, pa.int64())], [*others, "fingerprint"])

    schema = documents.select(*others, F.lit(0).cast("long").alias("fingerprint")).schema
    return documents.withColumn("text", F.col("text").cast("binary")).mapInArrow(fingerprinted, schema)


def segment_cells(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(cells, rows, home): where each fingerprint lies in a grid of bit counts, and which cells it visits.

    Its 32 two-bit segments become counts of 0 to 2. The Manhattan distance of two such points is
    at most the number of differing bits, so with the segments in ``max_bits // 2 + 1`` parts, two
    near fingerprints are at most 1 apart in one part. There one of them, or both, lies in a cell
    that the other one visits: its own, or one with a single count higher by 1.
    """
    counts = (prints & LOWER_BITS) + ((prints >> np.uint64(1)) & LOWER_BITS)
    for part, segments in enumerate(np.array_split(np.arange(32), max_bits // 2 + 1)):
        inside = np.uint64(sum(3 << (2 * int(s)) for s in segments))
        seed = np.uint64(part * 0x9E3779B97F4A7C15 % 2**64)
        own = counts & inside
        yield own ^ seed, np.arange(len(prints)), True
        for segment in segments:
            shift = np.uint64(2 * int(segment))
            rows = np.flatnonzero((own >> shift) & np.uint64(3) < 2)
            yield (own[rows] + (np.uint64(1) << shift)) ^ seed, rows, False


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(left, right) links that connect all distinct fingerprints with at most ``max_bits`` differing bits."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for cells, rows, home in segment_cells(values.view(np.uint64), max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(values[rows]), pa.array(np.full(len(rows), home))], ["cell", "member", "home"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (table := gathered(batches)) is not None:
            value = table["member"].to_numpy().view(np.uint64)
            yield links_in_cells(table, lambda i, j: np.bitwise_count(value[i] ^ value[j]) <= max_bits)

    rows = prints.mapInArrow(placed, "cell long, member long, home boolean")
    return dealt(in_blocks(rows)).mapInArrow(compared, "left long, right long")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, ``fingerprint`` and ``component_id`` of every row of ``documents`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; the component
    is named by the smallest doc_id that links lead to. Texts without words, null among them,
    share the fingerprint 0. Copies are joined as one fingerprint, however many there are.
    """
    prints = stored(fingerprints(documents.select("doc_id", "text"), shingle), "fingerprints")
    distinct = stored(prints.select("fingerprint").distinct(), "distinct-fingerprints")
    found = components(near_fingerprints(distinct, max_bits), "left", "right")
    grouped = prints.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(names, "component").select("doc_id", "fingerprint", "component_id")
