"""Collocations against a plain count of all phrases of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from isotherm.llm.collocations import _phrases, collocations, word_hashes

SCHEMA = "text string, lang string, phrase string, n long"


def plain(documents, least, absorbed, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang, *_ in documents:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        frequent, rows = {p: a for p, a in found.items() if len(p) > 1 and a >= least}, []
        for phrase, a in frequent.items():
            longer = [b for other, b in frequent.items() if len(other) > len(phrase) and any(other[i : i + len(phrase)] == phrase for i in range(len(other)))]
            if any(100 * b >= absorbed * a for b in longer):
                continue
            score, cut = min((1000 * a * sizes[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score


def made_up_documents():
    rng = random.Random(6)
    words = ["Red", "blue", "a", "é", "日本", "x y", "Ä", "b'", "0"]
    fixed = ["red blue a é 0 0", "A  a\ta a a a a", "日本 x y. blue"]
    for i in range(400):
        text = rng.choice([" ", ", ", "\n", "\t"]).join(rng.choices(words, k=rng.randint(0, 30)))
        yield (f"{rng.choice(fixed)} {text}", rng.choice(["en", "en", "de", None]), "p", 1)
    yield from [(None, "en", None, None), ("", None, "p", 1), ("only once", "fr", "p", 1), (". ; !", "xx", "p", 1), ("red blue " * 30_000, "en", "p", 1)]


def test_collocations_match_a_plain_count(spark):
    documents = [*made_up_documents()]
    table = spark.createDataFrame(documents, SCHEMA).repartition(5)
    for least, absorbed, top in ((20, 100, 2000), (5, 60, 7)):
        found = collocations(table, least, absorbed, top)
        assert sorted(tuple(row) for row in found.collect()) == sorted(plain(documents, least, absorbed, top))


def test_phrases_that_the_sample_lacks_are_found(spark):
    # A single text holds everything, so the sample has all or nothing of it.
    for word in "abcdefgh":
        documents = [(f"{word} two three four five. " * 50, "en", "p", 1)]
        found = collocations(spark.createDataFrame(documents, SCHEMA), 10)
        assert [row.phrase for row in found.collect()] == [f"{word} two three four five"]


def test_later_passes_count_what_earlier_ones_left_out():
    # Crowded sets, in which many phrases are by chance, repeated words above all.
    rng = np.random.default_rng(3)
    _, words = word_hashes(b"".join(b"w%d " % i * 6 + b"\n" for i in range(3000)), "en")
    first = rng.integers(0, 2**63, 1024, np.uint64)
    second = first | rng.integers(0, 2**63, 1024, np.uint64)

    def given(*sets):
        return [(length, start) for length, starts, _ in _phrases(words, *sets, 5, range(1, 6)) for start in starts.tolist()]

    assert sorted(given(first, None) + given(second, first)) == sorted(given(second, None))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
