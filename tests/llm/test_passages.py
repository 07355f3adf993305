"""Repeated passages against looking up every window in a dictionary."""

from __future__ import annotations

import random

import numpy as np

from isotherm.llm.fmindex import FMIndex
from isotherm.llm.passages import without_repeated_passages


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    sizes = rng.integers(3, 12, 60)
    numbers = rng.integers(0, 4, sizes.sum()).astype(np.uint32) * 1_000_003
    sequences = np.split(numbers, np.cumsum(sizes)[:-1])
    index = FMIndex(numbers, sizes)
    for start, sequence in zip(index.starts, sequences, strict=True):
        low, high = index.intervals(np.array([start]), 3)
        found = sorted(index.order[low[0] : high[0]].tolist())
        assert found == [s + i for s, other in zip(index.starts, sequences, strict=True) for i in range(len(other) - 2) if np.array_equal(other[i : i + 3], sequence[:3])]


def _expected(rows, size):
    first, out = {}, set()
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    for doc_id, words in split:
        for i in range(len(words) - size + 1) if doc_id is not None else ():
            window = tuple(words[i : i + size])
            first[window] = min(first.get(window, doc_id), doc_id)
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - size + 1) if doc_id is not None else ():
            if first[tuple(words[i : i + size])] < doc_id:
                gone |= set(range(i, i + size))
        out.add((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


def test_documents(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    rng = random.Random(9)
    shared = [" ".join(rng.choice("abcde") for _ in range(40)) for _ in range(5)]
    rows += [(2000 + i, " ".join(rng.choice(shared)[rng.randrange(20) :] for _ in range(3))) for i in range(60)]
    rows += [(3000, None), (3001, ""), (3002, "é " * 12), (3003, "é " * 13), (3004, "é\t" * 30_000), (3005, "  " * 14), (None, shared[0])]
    found = without_repeated_passages(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string"), 13).collect()
    assert len(found) == len(rows)
    assert {tuple(row) for row in found} == _expected(rows, 13)


def test_long_passages_that_differ_late(spark):
    rng = random.Random(2)
    shared = " ".join(f"w{i}" for i in range(45))
    rows = [(i, f"{shared} " + " ".join(rng.choice("xy") for _ in range(8))) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(row) for row in without_repeated_passages(table, 50).collect()} == _expected(rows, 50)


def test_words_with_equal_short_hashes_differ(spark):
    # The two numbers agree in the lower half of their 64-bit hashes.
    rows = [(i, " ".join(["one two three four five six", word, "eight nine ten eleven twelve thirteen"])) for i, word in enumerate(("130737", "181333", "130737"))]
    found = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 13).collect()
    assert {tuple(row) for row in found} == _expected(rows, 13)


def test_rows_with_one_id_keep_their_own_words(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    rows = [(1, passage), (2, f"own words here {passage}"), (2, "other words that repeat nothing at all " * 2), (2, None), (None, passage), (None, "x")]
    found = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 13).collect()
    assert sorted(((r.doc_id, r.kept) for r in found), key=repr) == sorted([(1, passage), (2, "own words here"), (2, rows[2][1].strip()), (2, ""), (None, passage), (None, "x")], key=repr)


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
