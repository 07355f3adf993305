"""Repeated lines against comparing every pair of lines with the textbook edit distance."""

from __future__ import annotations

import random

import numpy as np

from isotherm.llm.edits import Lines, segment_probes
from isotherm.llm.lines import repeated_lines, without_repeated_lines


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _edited(rng, line, edits):
    line = list(line)
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        kind = rng.randrange(3)
        if kind == 0:
            line.insert(at, rng.choice("abé𝄞 "))
        elif line:
            line[min(at, len(line) - 1) : min(at, len(line) - 1) + 1] = [] if kind == 1 else [rng.choice("abé𝄞 ")]
    return "".join(line)


def _pairs(rng, n):
    for _ in range(n):
        line = "".join(rng.choice("abé𝄞 ") for _ in range(rng.choice((0, 1, 3, 8, 30, 100))))
        yield line, _edited(rng, line, rng.randrange(6))


def test_edit_distance():
    rng = random.Random(3)
    pairs = list(_pairs(rng, 800))
    lines = Lines([line for pair in pairs for line in pair])
    left = np.arange(len(pairs)) * 2
    for edits in (1, 2, 3):
        assert lines.within(left, left + 1, edits).tolist() == [_distance(a, b) <= edits for a, b in pairs]


def test_near_lines_share_a_probe():
    for a, b in _pairs(random.Random(5), 3000):
        for edits in (1, 2, 3):
            if min(len(a), len(b)) > edits and _distance(a, b) <= edits:
                short, long = sorted((a, b), key=len)
                homes = {(seed, short[i:j]) for seed, i, j, home in segment_probes(len(short), 0, edits) if home}
                assert homes & {(seed, long[i:j]) for seed, i, j, _ in segment_probes(len(long), 0, edits)}


def _expected(rows, min_chars, edits):
    places = sorted((doc_id, place, line) for doc_id, text in rows for place, line in enumerate((text or "").split("\n")) if line.strip() or len(line) >= min_chars)
    lines = sorted({line for _, _, line in places})
    group = {line: line for line in lines}
    for a in lines:
        for b in lines:
            if group[a] != group[b] and min(len(a), len(b)) >= min_chars and abs(len(a) - len(b)) <= edits and _distance(a, b) <= edits:
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {line: new if found == old else found for line, found in group.items()}
    seen, out = set(), {}
    for doc_id, place, line in places:
        if group[line] in seen:
            out.setdefault(doc_id, []).append(place)
        seen.add(group[line])
    return out


def test_documents(spark):
    rng = random.Random(11)
    base = ["".join(rng.choice("abcdefghij é") for _ in range(rng.randint(8, 40))) for _ in range(12)]
    rows = [(i, "\n".join(_edited(rng, rng.choice(base), rng.choice((0, 0, 1, 2, 4))) for _ in range(rng.randint(1, 6)))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, (base[0] + "\n") * 2000), (104, "long " * 10_000), (105, "long " * 10_000)]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, line string")
    expected = _expected(rows, 12, 2)
    assert {r.doc_id: r.repeated for r in repeated_lines(table, 12, 2).collect()} == expected
    texts = {r.doc_id: r.text for r in without_repeated_lines(table, 12, 2).collect()}
    assert texts == {i: t and "\n".join(line for k, line in enumerate(t.split("\n")) if k not in expected.get(i, [])) for i, t in rows}


def test_short_lines_repeat_only_exact_copies(spark):
    texts = ["Read more\n\n \t\nA first text", "Read more\n\n \t\nRead mode", "}\n}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.repeated for r in repeated_lines(table).collect()} == {1: [0], 2: [1]}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_lines(empty).collect() == []


def test_rows_with_one_id_keep_their_own_lines(spark):
    texts = [(1, "a line that repeats\nfirst"), (1, "second\na line that repeats"), (1, "third"), (None, "a line that repeats"), (None, "x")]
    table = spark.createDataFrame([(i, text, "y", 1) for i, text in texts], "doc_id long, text string, repeated_lines string, _own_id int")
    found = sorted((row.text for row in without_repeated_lines(table).collect()))
    assert found == sorted(["first", "second", "third", "a line that repeats", "x"])
    assert without_repeated_lines(table).columns == table.columns
