"""Token ids in compressed blocks: each block transposed into byte or bit planes.

A file is a Parquet table with a row for each block of ``BLOCK`` ids, so any store that Spark writes
to can hold it. ``planes`` has the zstandard-compressed planes; the other columns are the chunk
index, which can be read without them: ``part`` and ``block`` give the order, ``first`` and
``n_ids`` the place in the part, and ``documents`` what the block holds of each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.llm.tables import broadcast_up_to, shuffle_partitions
from isotherm.llm.tokens import EncoderSource

#: Ids of a block; only the last one of a part is shorter.
BLOCK = 65_536
#: ``at``: the document's first id in the part; ``start``: that of this piece in the document.
PIECE = "struct<doc_id: long, at: long, n_tokens: long, start: long, offset: int, length: int>"
LAYOUT = f"part int, block int, first long, n_ids int, bits boolean, planes array<binary>, documents array<{PIECE}>"


def to_planes(ids: bytes, bits: bool) -> list[bytes]:
    """The first, second, ... byte (or bit) of all ids, each plane compressed on its own."""
    columns = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    if bits:
        columns = np.packbits(np.unpackbits(columns, axis=1, bitorder="little"), axis=0)
    compressor = zstandard.ZstdCompressor(level=3)
    return [compressor.compress(np.ascontiguousarray(plane).tobytes()) for plane in columns.T]


def from_planes(planes: list[bytes], n_ids: int, bits: bool) -> bytes:
    decompressor = zstandard.ZstdDecompressor()
    columns = np.stack([np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in planes], axis=1)
    if bits:
        columns = np.packbits(np.unpackbits(columns, axis=0, count=n_ids), axis=1, bitorder="little")
    return columns.tobytes()


def write_token_file(documents: DataFrame, source: EncoderSource, path: str, bits: bool = False) -> None:
    """Write the ids of ``documents`` (doc_id, text), in ascending order of doc_id, to ``path``.

    The order goes on from part to part; rows without doc_id come first. Null texts are empty: they
    have the end id alone.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = source.encoder(), TaskContext.get().partitionId()
        held, n_held, pieces, block, at = [], 0, [], 0, 0

        def finished() -> pa.RecordBatch:
            row = {"part": part, "block": block, "first": block * BLOCK, "n_ids": n_held, "bits": bits, "planes": to_planes(b"".join(held), bits), "documents": pieces}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = memoryview(encoder.document(text.as_py()))
                n_tokens, start = len(ids) // 4, 0
                while start < n_tokens:
                    length = min(BLOCK - n_held, n_tokens - start)
                    pieces.append({"doc_id": doc_id.as_py(), "at": at, "n_tokens": n_tokens, "start": start, "offset": n_held, "length": length})
                    held.append(ids[4 * start : 4 * (start + length)])
                    n_held, start = n_held + length, start + length
                    if n_held == BLOCK:
                        yield finished()
                        held, n_held, pieces, block = [], 0, [], block + 1
                at += n_tokens
        if n_held:
            yield finished()

    piece = pa.struct([("doc_id", pa.int64()), ("at", pa.int64()), ("n_tokens", pa.int64()), ("start", pa.int64()), ("offset", pa.int32()), ("length", pa.int32())])
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()), ("bits", pa.bool_()), ("planes", pa.list_(pa.binary())), ("documents", pa.list_(piece))])
    parts = shuffle_partitions(documents.sparkSession)
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, LAYOUT).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of each document.

    ``ids`` are little-endian 32-bit numbers. Documents inside one block come straight from it; only
    those that go on into another are put together by a shuffle.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                ids = from_planes(block["planes"], block["n_ids"], block["bits"])
                found = [{"part": block["part"], "ids": ids[4 * p["offset"] : 4 * (p["offset"] + p["length"])]} | p for p in block["documents"]]
                yield pa.RecordBatch.from_pylist(found, schema)

    names = ["part", "doc_id", "at", "n_tokens", "start"]
    schema = pa.schema([(name, pa.int32() if name == "part" else pa.int64()) for name in names] + [("ids", pa.binary())])
    blocks = spark.read.schema(LAYOUT).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def decoded(wanted) -> DataFrame:
        chosen = blocks.withColumn("documents", F.filter("documents", wanted)).where(F.size("documents") > 0)
        return chosen.select("part", "n_ids", "bits", "planes", "documents").mapInArrow(pieces, "part int, doc_id long, at long, n_tokens long, start long, ids binary")

    whole = decoded(lambda piece: piece["length"] == piece["n_tokens"]).drop("start")
    cut = decoded(lambda piece: piece["length"] < piece["n_tokens"]).groupBy("part", "doc_id", "at", "n_tokens")
    cut = cut.agg(F.array_sort(F.collect_list(F.struct("start", "ids"))).alias("pieces"))
    joined = F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    documents = whole.unionByName(cut.withColumn("ids", joined).drop("pieces"))
    # One row per part: sent to the documents, so that their ids need no shuffle.
    documents = documents.join(broadcast_up_to(before, 1_000_000), "part")
    return documents.select("doc_id", (F.col("at") + F.col("before")).alias("start"), "n_tokens", "ids")
