"""Toxicity: misspelled terms against plain edit distance, and accuracy on made-up documents that were held out."""

from __future__ import annotations

import random

from isotherm.llm import queries
from isotherm.llm.terms import END, MISSPELLED_FROM, TermFinder
from isotherm.llm.toxicity import WORD, _quoted, learn_toxicity, score_toxicity

#: Made-up words that stand for insults, and a made-up stem of further ones.
INSULTS = ["grobnik", "plurzel", "snavvle", "drupper"]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i, *(min(row[j] + (x != y), row[j + 1] + 1) for j, y in enumerate(b))]
        for j in range(1, len(row)):
            row[j] = min(row[j], row[j - 1] + 1)
    return row[-1]


def expected(word, term):
    """Edits between the term and the word, or its nearest beginning for a term without end; None beyond one."""
    whole, letters = term.endswith(END), term.rstrip(END)
    if word[:1] != letters[0]:
        return None
    least = min(edits(letters, word[:end]) for end in ([len(word)] if whole else range(1, len(word) + 1)))
    return least if least <= (len(letters) >= MISSPELLED_FROM) else None


def test_terms_match_edit_distance():
    rng = random.Random(4)
    terms = sorted({"".join(rng.choices("abc", k=rng.randint(3, 7))) + rng.choice(["", END]) for _ in range(40)})
    finder = TermFinder(terms)
    for _ in range(3000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 9)))
        found = {terms[term]: n for term, n in finder[word]}
        # A misspelled first letter never counts, so distances that need one are left out on both sides.
        wanted = {term: n for term in terms if (n := expected(word, term)) is not None and (n == 0 or edits(term.rstrip(END)[1:], word[1:]) <= 1 or not term.endswith(END))}
        assert {t: n for t, n in found.items() if t.endswith(END)} == {t: n for t, n in wanted.items() if t.endswith(END)}, word
        assert all(found.get(t) == 0 for t, n in wanted.items() if n == 0), word
        assert found.keys() <= wanted.keys(), word


def test_quoted_words():
    text = 'he said "you fool" again\n> quoted line here\nown words'
    assert [word for word, inside in zip(WORD.findall(text), _quoted(text), strict=True) if inside] == ["you", "fool", "quoted", "line", "here"]


def made_up_documents(n):
    rng = random.Random(9)
    plain = ["".join(rng.choices("aeioklmnrst", k=rng.randint(2, 8))) for _ in range(400)]
    for i in range(n):
        words, toxic = rng.choices(plain, k=rng.randint(5, 200)), int(rng.random() < 0.3)
        insults = [rng.choice(INSULTS) for _ in range(3)]
        if toxic:
            if rng.random() < 0.3:
                insults = [word[:3] + word[4:] for word in insults]  # one letter left out
            for word in insults:
                words.insert(rng.randrange(len(words)), word)
            text = " ".join(words)
        else:
            # Clean reports quote insults as often as toxic texts use them.
            text = " ".join(words) + (f' he wrote "{" ".join(insults)}" today' if rng.random() < 0.5 else "")
        yield i, text, toxic


def test_held_out_documents_and_odd_rows(spark, tmp_path):
    rows = [*made_up_documents(1500)]
    odd = [(5000, None), (5001, ""), (5002, "!!! 123"), (5003, "grobnik"), (5004, "a " * 200_000)]
    texts = [(i, text, 0.5, "x") for i, text, _ in rows] + [(i, text, None, None) for i, text in odd]
    spark.createDataFrame(texts, "doc_id long, text string, score double, toxic string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, toxic) for i, _, toxic in rows] + [(None, 1), (1, None), (2, 0), (2, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {row.doc_id: row for row in queries.toxic_documents(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts) and all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in found.values())
    held = [(toxic, found[i].predicted) for i, _, toxic in rows if found[i].held_out]
    assert len(held) > 200
    assert sum(predicted for toxic, predicted in held if toxic) > 0.95 * sum(toxic for toxic, _ in held)
    assert sum(predicted for toxic, predicted in held if not toxic) < 0.05 * len(held)
    assert found[5000].score == found[5001].score == found[5002].score < 0.5 < found[5003].score


def test_without_labels_every_document_scores_alike(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert len({row.score for row in score_toxicity(documents, learn_toxicity(documents, labels)).collect()}) == 1
    assert score_toxicity(documents.limit(0), learn_toxicity(documents.limit(0), labels)).count() == 0
