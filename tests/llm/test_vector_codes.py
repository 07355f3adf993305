"""Vector codes against plain search over all entries, on made-up vectors."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from isotherm.llm import queries
from isotherm.llm.vector_codes import CellSearch, encode_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def plain(rows, parts, entries, rounds):
    """(codebooks, {vec_id: (code, error)}) by comparing everything with everything, in whole numbers."""
    kept = sorted((i, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]) for i, v, *_ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    books = [[v[p * size : (p + 1) * size] for _, v in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [v[p * size : (p + 1) * size] for _, v in kept]
            at = [nearest(part, book)[1] for part in own]
            books[p] = [[sum(x) // at.count(k) for x in zip(*(part for part, j in zip(own, at, strict=True) if j == k), strict=True)] if k in at else entry for k, entry in enumerate(book)]
    codes = {}
    for i, v in kept:
        found = [nearest(v[p * size : (p + 1) * size], book) for p, book in enumerate(books)]
        codes[i] = "".join(f"{k:02x}" for _, k in found), sum(error for error, _ in found)
    return books, codes


def test_query_matches_plain_search(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i * 3 % 401, [rng.gauss(0, 0.3) for _ in range(32)], rng.choice([None, 1, 2]), "x", "y") for i in range(200)]
    rows += [(1000 + i, rows[0][1], 1, None, None) for i in range(5)] + [(2001, None, 1, "", ""), (-1, [float("nan")] * 32, 1, "", ""), (-2, [None] * 32, 1, "", ""), (-4, [float("inf")] * 32, 2, "", "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.compressed_embeddings(spark, str(tmp_path)).collect()
    books, codes = plain(rows, 16, 64, 2)
    assert {row.vec_id: (row.code, row.error) for row in found} == codes
    label = {i: label for i, _, label, *_ in rows}
    assert all(row.label_error == sum(error for i, (_, error) in codes.items() if label[i] == label[row.vec_id]) for row in found)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {row.codebooks_sha256 for row in found} == {hashlib.sha256(text.encode()).hexdigest()}


def test_cells_keep_every_entry_that_can_be_nearest():
    rng = np.random.default_rng(1)
    for _ in range(20):
        entries = rng.integers(-40, 40, (rng.integers(1, 30), 3))
        entries = np.r_[entries, entries[:3]]
        parts = rng.integers(-90, 90, (500, 3))
        distance = ((parts[:, None] - entries[None]) ** 2).sum(2)
        index, error = CellSearch(entries).nearest(parts)
        assert (index == distance.argmin(1)).all() and (error == distance.min(1)).all()


def test_no_usable_vectors(spark):
    vectors = spark.createDataFrame([(1, None, 1)], "vec_id long, vector array<double>, label int")
    for rows in (vectors, vectors.limit(0)):
        codes, books = encode_vectors(rows)
        assert codes.count() == 0 and books.size == 0
