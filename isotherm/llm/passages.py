"""Word passages that repeat across documents, found with an FM-index per shard of passages.

Passages are dealt to shards by what they hold: the smallest hash of the five-word runs in a window.
Equal windows have equal anchors, so a window only has to be searched for in one shard, and anchors
that a single document holds need no search at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.fmindex import FMIndex
from isotherm.llm.numbering import with_own_ids
from isotherm.llm.tables import broadcast_up_to, shuffle_partitions, stored

#: Words of the runs whose hashes anchor a window.
RUN = 5
#: Bytes of a word's hash by which the words of a window are compared, beside its anchor.
WORD_BYTES = 6
#: Most documents whose places are broadcast; beyond, the join shuffles.
BROADCAST_ROWS = 500_000
#: Windows that are searched for at a time.
CHUNK = 500_000


def anchored(words: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, anchors, first windows, numbers of windows) of the stretches that share an anchor."""
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)
    windows, none = len(words) - size + 1, np.empty(0, np.int64)
    if windows < 1:
        return hashes, none, none, none
    runs = np.zeros(len(words) - RUN + 1, np.uint64)
    for k in range(RUN):
        runs = (runs ^ hashes[k : k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    width = size - RUN + 1
    anchors = np.minimum.reduce([runs[k : k + windows] for k in range(width)]).view(np.int64)
    new = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    since = np.arange(windows) - np.repeat(new, np.diff(np.r_[new, windows]))
    starts = np.flatnonzero(since % width == 0)
    return hashes, anchors[starts], starts, np.diff(np.r_[starts, windows])


def _packed(hashes: np.ndarray) -> bytes:
    """The lower ``WORD_BYTES`` of each hash."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.pad(np.frombuffer(packed, np.uint8).reshape(-1, WORD_BYTES), ((0, 0), (0, 8 - WORD_BYTES))).view(np.uint64).ravel()


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose anchor another document has too."""
    found = [batch for batch in batches if batch.num_rows]
    if found:
        table = pa.Table.from_batches(found)
        _, group = np.unique(table["anchor"].to_numpy(), return_inverse=True)
        ids = table["doc_id"].to_numpy()
        low, high = np.full(group.max() + 1, np.iinfo(np.int64).max), np.full(group.max() + 1, np.iinfo(np.int64).min)
        np.minimum.at(low, group, ids)
        np.maximum.at(high, group, ids)
        yield from table.filter(pa.array((low < high)[group])).select(["doc_id", "start", "n"]).to_batches()


def _joined(spans: DataFrame) -> DataFrame:
    """(doc_id, spans): each document's windows (start, n) as a flat list of joined ranges, ends excluded."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for spans in batch.column("spans"):
                start, n = (spans.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate((start + n)[order])
                new = np.r_[True, start[1:] > end[:-1]]
                out.append(np.stack([start[new], end[np.r_[new[1:], True]]], axis=1).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.list_(pa.int32()))], ["doc_id", "spans"])

    grouped = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    return stored(grouped.mapInArrow(join, "doc_id long, spans array<int>"), "spans")


def _first_documents(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """For each different stretch of words, the smallest doc_id that holds each of its windows."""
    found = [batch for batch in batches if batch.num_rows]
    if not found:
        return
    table = pa.Table.from_batches(found)
    words = table["words"].to_pylist()
    sizes = np.array([len(w) // WORD_BYTES for w in words], np.int64)
    index = FMIndex(_unpacked(b"".join(words)), sizes, max(32, 2 * size))
    windows = sizes - size + 1
    begins = np.cumsum(windows) - windows
    at = np.repeat(index.starts - begins, windows) + np.arange(windows.sum())
    documents = np.r_[table["doc_id"].to_numpy()[index.sequence[index.order]], np.iinfo(np.int64).max]
    first = np.empty(len(at), np.int64)
    for chunk in range(0, len(at), CHUNK):
        low, high = index.intervals(at[chunk : chunk + CHUNK], size)
        low, places, back = np.unique(low, return_index=True, return_inverse=True)
        first[chunk : chunk + CHUNK] = np.minimum.reduceat(documents, np.stack([low, high[places]], axis=1).ravel())[::2][back]
    lists = pa.ListArray.from_arrays(pa.array(np.r_[begins, len(at)], pa.int32()), pa.array(first))
    for batch in pa.table({"anchor": table["anchor"], "key": table["key"], "first": lists}).to_batches(max_chunksize=10_000):
        yield batch


def repeated_windows(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, spans): starts of the windows of ``size`` words that a smaller doc_id has too, as ranges."""
    parts = shuffle_partitions(documents.sparkSession)
    documents = documents.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchored(text.as_py().split(), size)[1:] for text in batch.column("text")]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(starts) for _, starts, _ in found])
            columns = [np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*found, strict=True)] if found else [ids] * 3
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(ids), pa.array(columns[1].astype(np.int32)), pa.array(columns[2].astype(np.int32))], ["anchor", "doc_id", "start", "n"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("spans"), strict=True):
                words, anchor, start, n = anchored(text.as_py().split(), size)
                inside = np.searchsorted(spans.values.to_numpy(), start, "right") % 2 == 1
                for a, s, k in zip(anchor[inside].tolist(), start[inside].tolist(), n[inside].tolist(), strict=True):
                    rows.append((a, doc_id, s, _packed(words[s : s + k + size - 1])))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor", "doc_id", "start", "words"])

    rows = documents.mapInArrow(anchors, "anchor long, doc_id long, start int, n int").repartition(parts, "anchor")
    shared = _joined(rows.mapInArrow(_shared, "doc_id long, start int, n int"))
    found = documents.join(broadcast_up_to(shared, BROADCAST_ROWS), "doc_id").select("doc_id", "text", "spans")
    found = stored(found.mapInArrow(stretches, "anchor long, doc_id long, start int, words binary").withColumn("key", F.xxhash64("words")), "stretches")
    different = found.groupBy("anchor", "key", "words").agg(F.min("doc_id").alias("doc_id")).repartition(parts, "anchor")
    first = different.mapInArrow(lambda batches: _first_documents(batches, size), "anchor long, key long, first array<long>")
    matched = found.select("anchor", "key", "doc_id", "start").join(first, ["anchor", "key"])
    hits = F.filter(F.transform("first", lambda doc, i: F.when(doc < F.col("doc_id"), F.col("start") + i)), lambda start: start.isNotNull())
    return _joined(matched.select("doc_id", F.explode(hits).alias("start"), F.lit(1).alias("n")))


def without_repeated_passages(documents: DataFrame, size: int = 13) -> DataFrame:
    """doc_id, ``n_words``, ``n_removed`` and ``kept`` for every row of ``documents`` (doc_id, text).

    Words stand between ASCII white space. Each word goes that is part of ``size`` consecutive words
    that also begin somewhere in a document with a smaller doc_id; ``kept`` is the others, joined by
    spaces. Of rows with the same doc_id, later ones count as later documents; rows without one are left
    as they are, null texts have no words. Words are told apart by 48-bit hash.
    """
    rows = with_own_ids(documents.select("doc_id", "text"), "own_id")
    texts = rows.select(F.when(F.col("doc_id").isNotNull(), F.col("own_id")).alias("doc_id"), F.col("doc_id").alias("given_id"), F.col("text").cast("binary").alias("text"))
    spans = repeated_windows(texts, size)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.column("given_id").to_pylist(), batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                words = (text.as_py() or b"").split()
                gone = np.zeros(len(words), bool)
                for start, end in zip((spans or [])[::2], (spans or [])[1::2], strict=True):
                    gone[start : end + size - 1] = True
                left = [word for word, out in zip(words, gone.tolist(), strict=True) if not out] if spans else words
                rows.append((doc_id, len(words), len(words) - len(left), b" ".join(left)))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "n_words", "n_removed", "kept"])

    joined = texts.join(broadcast_up_to(spans, BROADCAST_ROWS), "doc_id", "left").select("given_id", "text", "spans")
    return joined.mapInArrow(kept, "doc_id long, n_words long, n_removed long, kept binary").withColumn("kept", F.col("kept").cast("string"))
