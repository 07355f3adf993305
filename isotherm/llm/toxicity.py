"""Toxic documents found by a learned lexicon of terms, their misspellings and their context."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.tables import stored
from isotherm.llm.terms import END, TermFinder

#: Most labelled rows that the model is learned from.
TRAINING_ROWS = 20_000
#: Letters of word beginnings that may be terms.
SHORTEST, LONGEST = 4, 10
#: Terms of the lexicon at most, the toxic documents that must hold one, and how many times as common a
#: term must be in toxic texts.
MOST_TERMS, LEAST_DOCUMENTS, LEAST_RATIO = 2000, 5, 3.0
#: Words of the window in which terms add up.
WINDOW = 50
WORD = re.compile(r"[^\W\d_]+")
#: Words, quote marks, and quoted lines up to their end.
MARKED = re.compile(r"""(?m)^[ \t]*>.*$|[^\W\d_]+|["“”„«»]""")
QUOTE = re.compile(r"""(?m)["“”„«»]|^[ \t]*>""")
FEATURES = ["outside", "quoted", "rate", "window"]


@dataclass
class ToxicityModel:
    """``weights``: the log odds of each term, as written and misspelled; ``factors``: those of ``FEATURES`` and a constant."""

    terms: list[str]
    weights: list[tuple[float, float]]
    factors: list[float] = field(default_factory=lambda: [0.0] * (len(FEATURES) + 1))


_FINDERS: dict[tuple[str, ...], TermFinder] = {}


def _finder(terms: list[str]) -> TermFinder:
    """The finder of this Python process, which keeps its memory from task to task."""
    key = tuple(terms)
    if key not in _FINDERS:
        _FINDERS.clear()
        _FINDERS[key] = TermFinder(terms)
    return _FINDERS[key]


def _quoted(text: str) -> list[bool]:
    """For each word whether it stands between quote marks or in a quoted line; empty if nothing is quoted."""
    inside, found = False, []
    if not QUOTE.search(text):
        return found
    for part in MARKED.findall(text):
        if part[0] in '"“”„«»':
            inside = not inside
        elif part.lstrip(" \t").startswith(">"):
            found += [True] * len(WORD.findall(part))
        else:
            found.append(inside)
    return found


def features(text: str | None, finder: TermFinder, weights: list[tuple[float, float]]) -> list[float]:
    """The document's weight of terms outside and inside quotes, their rate, and the heaviest window.

    Only terms outside quotes count in the last two. All are 0 without terms.
    """
    words = WORD.findall((text or "").lower())
    hits = [(at, max(weights[term][edits] for term, edits in terms)) for at, terms in enumerate(map(finder.__getitem__, words)) if terms]
    hits = [(at, weight) for at, weight in hits if weight > 0]
    if not hits:
        return [0.0] * len(FEATURES)
    quoted = _quoted(text.lower()) or [False] * len(words)
    outside = np.array([(at, weight) for at, weight in hits if not quoted[at]]).reshape(-1, 2)
    total = np.r_[0.0, np.cumsum(outside[:, 1])]
    ends = np.searchsorted(outside[:, 0], outside[:, 0] + WINDOW)
    window = float((total[ends] - total[:-1]).max(initial=0.0))
    inside = sum(weight for at, weight in hits if quoted[at])
    return [math.log1p(total[-1]), math.log1p(inside), 100 * total[-1] / (len(words) + WINDOW), math.log1p(window)]


def _lexicon(rows: DataFrame) -> list[str]:
    """Words and beginnings of words that are much more common in toxic texts of ``rows`` (text, toxic)."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([^\W\d_]+)".replace(r"\W\d_", r"\P{L}"))))
    counts = rows.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum("toxic").cast("long").alias("toxic"), F.sum(1 - F.col("toxic")).cast("long").alias("clean")
    )
    counts = stored(counts, "word-counts")
    toxic, clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return []
    lengths = F.sequence(F.lit(SHORTEST), F.greatest(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST))))
    beginnings = F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))
    terms = counts.select(F.explode(F.concat(F.filter(beginnings, lambda b: F.length(b) >= SHORTEST), F.array(F.concat("word", F.lit(END))))).alias("term"), "toxic", "clean")
    terms = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean)
    terms = terms.where((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO)).withColumn("gain", F.col("toxic") * F.log(ratio))
    # Of beginnings that the same words have, only the longest counts.
    same = terms.groupBy("toxic", "clean", F.substring("term", 1, SHORTEST)).agg(F.max_by("term", F.struct(F.length("term"), "term")).alias("term"), F.max("gain").alias("gain"))
    return sorted(row["term"] for row in same.orderBy(F.desc("gain"), "term").limit(MOST_TERMS).collect())


def _term_weights(rows: DataFrame, terms: list[str]) -> list[tuple[float, float]]:
    """Log odds of each term, as written and misspelled, by how often documents of each label hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, found = _finder(terms), np.zeros((len(terms) * 2 + 1, 2), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = set(WORD.findall((text or "").lower()))
                found[-1, toxic] += len(words)
                for word in words:
                    for term, edits in finder[word]:
                        found[2 * term + edits, toxic] += 1
        at = np.flatnonzero(found.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at, 0]), pa.array(found[at, 1])], ["at", "clean", "toxic"])

    counts = np.zeros((len(terms) * 2 + 1, 2))
    sums = rows.select("text", "toxic").mapInArrow(count, "at long, clean long, toxic long").groupBy("at").agg(F.sum("clean"), F.sum("toxic"))
    for at, clean, toxic in sums.collect():
        counts[at] = clean, toxic
    # One occurrence more than seen keeps rare terms near the odds of any word, and misspellings
    # near those of the term: they weigh as much unless clean texts hold words that look like it.
    written = counts[:-1:2] + counts[-1] / max(counts[-1].sum(), 1)
    misspelled = counts[1::2] + written / written.sum(axis=1, keepdims=True)
    odds = np.log(np.stack([written, misspelled], axis=1) / np.maximum(counts[-1], 1))
    return [tuple(pair) for pair in np.maximum(odds[..., 1] - odds[..., 0], 0.0).tolist()]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> list[float]:
    """Factors of a logistic regression with a constant, by Newton's method; only the constant is free of the ridge."""
    x = np.c_[x, np.ones(len(x))]
    factors, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        step = np.linalg.solve((x * (share * (1 - share))[:, None]).T @ x + penalty, x.T @ (y - share) - penalty @ factors)
        factors = factors + step
        if np.abs(step).max() < 1e-8:
            break
    return factors.tolist()


def learn_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from the texts of ``documents`` (doc_id, text) and their ``labels`` (doc_id, toxic 0 or 1).

    Uses at most ``max_rows`` labelled rows, chosen by the hash of their ids; ids with two labels and
    null labels are left out. Only the lexicon, its counts and a few numbers for each of these rows reach
    the driver. Without texts of both labels the model scores every document alike.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("_other"))
    known = known.where("toxic = _other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "toxic")
    rows = stored(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"), "labelled-texts")
    terms = _lexicon(rows.where("text is not null").dropDuplicates())
    model = ToxicityModel(terms, _term_weights(rows.dropDuplicates(), terms))
    found = _with_features(rows, model, ["toxic"]).select("toxic", *FEATURES).toPandas()
    if found["toxic"].nunique() == 2:
        model.factors = fit_logistic(found[FEATURES].to_numpy(), found["toxic"].to_numpy())
    elif len(found):
        model.factors[-1] = 5.0 if found["toxic"].iloc[0] else -5.0
    return model


def _with_features(documents: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """``keep`` and the ``FEATURES`` of each row of ``documents`` (text)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(model.terms)
        for batch in batches:
            found = np.array([features(text.as_py(), finder, model.weights) for text in batch.column("text")], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), *map(pa.array, found.T)], [*keep, *FEATURES])

    chosen = documents.select(*keep, "text")
    schema = ", ".join([*(f"`{name}` {chosen.schema[name].dataType.simpleString()}" for name in keep), *(f"{name} double" for name in FEATURES)])
    return chosen.mapInArrow(add, schema)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, ``score`` from 0 to 1 and the ``FEATURES`` behind it, for every row of ``documents`` (doc_id, text).

    Null and empty texts get the score of a text without any term.
    """
    logit = F.lit(model.factors[-1])
    for name, factor in zip(FEATURES, model.factors, strict=False):
        logit = logit + F.col(name) * factor
    return _with_features(documents, model, ["doc_id"]).withColumn("score", 1 / (1 + F.exp(-logit)))
