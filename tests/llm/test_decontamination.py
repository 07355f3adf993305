"""Benchmark passages found by the prefix join, against a plain scan for every window."""

from __future__ import annotations

import re

from isotherm.llm.decontamination import mark_contamination

NO_WORD = re.compile("[\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [word for word in NO_WORD.split(lower) if word]


def _expected(documents, items, size):
    windows = {}
    for item_id, text in items:
        words = _words(text)
        for i in range(max(len(words) - size + 1, 1) if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).update([] if item_id is None else [str(item_id)])
    out = []
    for doc_id, text in documents:
        words, hit, found = _words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


def _found(spark, documents, items, size, **options):
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = mark_contamination(docs, bench, size, **options).collect()
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows), key=repr)


def test_small_texts(spark):
    documents = [
        (1, "one two three four five six"),
        (2, "zero One, TWO three; four! one two three four one"),
        (3, None),
        (4, ""),
        (5, "a a a a a a a"),
        (5, "a a a a a a a"),
        (6, "Été déjà vu; été déjà Été"),
        (7, "short"),
        (None, "x short x"),
        (8, "three four five " * 3000),
    ]
    items = [(1, "one two three four five"), (2, "a a a a"), (3, "short"), (4, None), (5, "..."), (10, "One two THREE four"), (None, "déjà vu"), (7, "été déjà")]
    assert _found(spark, documents, items, 4) == _expected(documents, items, 4)


def test_stored_documents(spark, data_dir):
    def rows(name, *columns):
        return [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").select(*columns).collect()]

    documents, items = rows("documents", "doc_id", "text"), rows("benchmark", "item_id", "text")
    found = _found(spark, documents, items, 10)
    assert found == _expected(documents, items, 10)
    assert any(n_hit for _, _, n_hit, _ in found)
    assert _found(spark, documents, items, 10, block_bytes=200_000) == found


def test_empty_tables(spark):
    assert _found(spark, [], [(1, "a b")], 10) == []
    assert _found(spark, [(1, "a b")], [], 10) == [(1, 2, 0, [])]
