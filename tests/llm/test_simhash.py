"""Fingerprints and groups of near duplicates against comparing every pair."""

from __future__ import annotations

import random

import xxhash

from isotherm.llm import cells
from isotherm.llm.simhash import fingerprint, near_duplicates, near_fingerprints


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(nodes, near):
    """The smallest node that each node reaches, by comparing all pairs."""
    group = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if group[b] < group[a] and near(a, b):
                    group[a] = group[b]
                    changed = True
    return group


def _signed(value):
    return value - 2**64 if value >= 2**63 else value


def test_links_connect_all_near_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(cells, "MOST_IN_TASK", 8)
    rng = random.Random(7)
    values = {0, 2**64 - 1, 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 14)):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
    for max_bits in (3, 4):
        expected = _groups(sorted(map(_signed, values)), lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits)
        links = near_fingerprints(spark.createDataFrame([(_signed(v),) for v in values], "fingerprint long"), max_bits).collect()
        linked = {(r.left, r.right) for r in links} | {(r.right, r.left) for r in links}
        assert all(((a ^ b) & (2**64 - 1)).bit_count() >= 1 for a, b in linked)
        assert _groups(sorted(map(_signed, values)), lambda a, b: (a, b) in linked) == expected


def test_documents(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    rows += [(10_001, None), (10_002, ""), (10_003, " \n"), (10_004, "Two words"), (10_005, "two\u000bWORDS"), (10_005, "two words"), (10_006, "É é É"), (10_007, "so it goes " * 40_000)]
    prints = {doc_id: _signed(_fingerprint(text)) for doc_id, text in rows}
    expected = _groups(sorted(prints), lambda a, b: ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 3)
    table = spark.createDataFrame([(i, t, "extra", 0) for i, t in rows], "doc_id long, text string, component string, fingerprint int")
    found = near_duplicates(table).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, prints[i], expected[i]) for i in prints}


def test_known_values_and_empty_table(spark):
    assert fingerprint(None, 3) == fingerprint(b" \t", 3) == 0
    assert fingerprint(b"One TWO", 3) == _signed(xxhash.xxh64_intdigest(b"one two", 42))
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
