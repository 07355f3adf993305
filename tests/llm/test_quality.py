"""Counts of the quality rules against plain loops, and verdicts on hosts."""

from __future__ import annotations

import re
from collections import Counter

from isotherm.llm.quality import judge, rule_counts

WORD = re.compile("[^\x20\x09-\x0d]+")


def _expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_counts(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = [r.text for r in stored.select("text").collect()]
    texts += [None, "", " ", "a", "a a", "a a a", "a a a a", "a b c a b c", "x\n x\nx\n\n\n \n", "€ # * \x0b\x1c  é\r\n", "a b c d " * 5000, "a b a b a b c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in rule_counts(rows).collect():
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert found == _expected(texts[row.doc_id]), texts[row.doc_id]


def test_hosts(spark):
    good, bad = " ".join(f"word{i}" for i in range(60)), "too short"
    rows = [(i, "good.example", good) for i in range(40)] + [(100 + i, "bad.example", bad if i % 10 else good) for i in range(40)]
    rows += [(200, "small.example", bad), (201, "small.example", good), (202, None, good), (203, None, None)]
    rows += [(300 + i, f"host{i % 20}.example", good) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, host string, text string")
    kept = {r.doc_id for r in judge(table, "host").where("kept").collect()}
    assert kept == {i for i, host, text in rows if text == good and host != "bad.example"}


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, host string, text string"), "host").collect() == []
