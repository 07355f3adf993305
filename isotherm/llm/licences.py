"""Licences recognised by their sentences: known sentences, then rules on their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.licence_table import NAME_CUTS, NAMES, RULES, SENTENCES

#: The end of a sentence; not "v. 2.0", "Name Inc. nor", "Foundation; either version" or "License: MIT".
SENTENCE_END = r"(?i)(?:(?<!\b(?:v|inc|ltd|corp))\.|(?<!foundation);|(?<!license)(?<!identifier):|[!?])[.;:!?]*(?=\s|$)"
#: A line without words, or one that names the holder of the copyright: no sentence runs across it.
BREAK = r"\n[^a-z0-9\n]*(?=\n)|(?:^|\n)[^a-z0-9\n]*(?:copyright\b(?! (?:notice|holder|owner|licen|statement|and|or|law))|\(c\)|©)[^\n]*"
#: A line that may be a sentence of its own, since it does not go on in lower case.
LINE = r"\n(?![^a-zA-Z0-9\n]*(?-i:[a-z]))"
#: How a sentence begins that goes on with the name of a licence. Denials and conditions do not count.
STATEMENT = (
    r"^(?:(?:(?:(?!(?:not|no|none|nothing|neither|nor|never|if|unless|except|whether) )[a-z0-9]+ ){1,9}?(?:is|are) )?"
    r"(?:(?:also|hereby|dual|freely|made) ){0,2}"
    r"(?:(?:licen[sc]ed|released|distributed|published|provided|available|offered|shared)(?: to you)? under|subject to|governed by|covered by)"
    r"|you (?:can|may) redistribute (?:it|this [a-z]+) and or modify (?:it|this [a-z]+) under"
    r"|(?:this|the|all|our) (?:[a-z0-9]+ ){1,4}?(?:is|are) under|(?:spdx )?licen[sc]e(?: identifier| is)?)"
    r" (?:the )?(?:terms (?:and conditions )?of )?(?:either (?:of )?|both )?(?:the |an? )?"
)
#: A statement that goes on in a list with one licence a line: its beginning and first item, or a further
#: item. What stands in brackets after a licence does not count.
LISTED = r"(?i)(\bunder)(?: the terms of)? (?:either|any|one|both) of\b[^\n:]*:?\s*\n\s*[*+•-]\s*([^\n(]+)[^\n]*|\G(?!\A)(?:\n[ \t]+\w[^\n]*)*\n\s*[*+•-]\s*([^\n(]+)[^\n]*"
#: Between two licences of one statement.
ALSO = r" (?:and|or) (?!later|newer|any later|at your option|revised)(?:the )?"


def _sentences(text: Column) -> Column:
    """The text cut at sentence ends, twice: with each line on its own, and with lines run together.

    Licences listed under one statement are joined by "or" first.
    """
    listed = F.regexp_replace(F.regexp_replace(text, LISTED, "$1 $2\u0001$3"), "\u0001 \u0001| \u0001(?! )", " or ")
    text = F.when(text.rlike(r"(?i) (?:either|any|one|both) of\b[^\n:]*:?\s*\n\s*[*+•-]"), listed).otherwise(text)
    by_line = F.split(text, f"{SENTENCE_END}|{LINE}")
    joined = F.when(F.instr(text, "\n") > 0, F.split(text, f"{SENTENCE_END}|{BREAK}"))
    return F.array(by_line, joined)


def _normalised(sentence: Column) -> Column:
    """Words of letters and digits, without comment marks, list numbers or letters in front."""
    sentence = F.when(F.instr(sentence, "+") > 0, F.regexp_replace(sentence, r"(?<=[0-9])\+", " or later")).otherwise(sentence)
    words = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    return F.regexp_replace(words, "^(?:[0-9]|[abc]) (?=redistributions|neither)|(?<=^neither the name ).*(?= nor the names of )", "")


def _name_key(name: Column) -> Column:
    """The form in which a licence's name is looked up, marked by "=" against other sentences."""
    for pattern, new in NAME_CUTS:
        name = F.regexp_replace(name, pattern, new)
    return F.concat(F.lit("="), name)


def _known(documents: DataFrame) -> DataFrame:
    """(key, name, licence): known sentences, and names with the licence that a statement of them means."""
    rows = [("", words, name, None) for name, wordings in SENTENCES.items() for words in wordings]
    rows += [("=", words, f"{licence.lower()}-stated", licence) for licence, names in NAMES.items() for words in names]
    known = documents.sparkSession.createDataFrame(rows, "kind string, words string, name string, licence string")
    words = _normalised(F.col("words"))
    return known.select(F.when(F.col("kind") == "=", _name_key(words)).otherwise(words).alias("key"), "name", "licence").distinct()


def find_licences(documents: DataFrame) -> DataFrame:
    """doc_id, ``sentences`` and ``licences`` of every row (doc_id, text) that holds a known sentence.

    ``sentences`` are the identifiers in the order of the text; ``licences`` the sorted names of those
    that a sentence states ("licensed under ...") or whose rule is met, none if sentences are out of
    order or missing. Where one rule begins with another, only the longer one counts. Null texts hold
    no sentence.
    """
    cuts = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), F.posexplode(_sentences(F.col("text"))).alias("cut", "parts"))
    parts = cuts.select("doc_id", "row", "cut", F.posexplode("parts").alias("place", "part"))
    parts = parts.where(F.length("part") >= 10).withColumn("sentence", _normalised(F.col("part")))
    parts = parts.withColumn("sentence", F.regexp_replace("sentence", STATEMENT, "= "))
    names = F.transform(F.split(F.ltrim(F.regexp_replace("sentence", "^=", "")), ALSO), lambda name: _name_key(F.trim(name)))
    keys = F.when(F.col("sentence").startswith("="), names).otherwise(F.array("sentence"))
    found = parts.select("doc_id", "row", "cut", "place", F.posexplode(keys).alias("at", "key")).join(F.broadcast(_known(documents)), "key")
    found = found.groupBy("doc_id", "row", "cut").agg(F.array_sort(F.collect_list(F.struct("place", "at", "name", "licence"))).alias("known"))
    found = found.withColumn("names", F.transform("known", lambda at: at["name"]))
    sequence = F.concat(F.lit(" "), F.array_join("names", " "), F.lit(" "))
    met = []
    for licence, names in RULES:
        rest = sequence
        for _, longer in RULES:
            if len(longer) > len(names) and longer[: len(names)] == names:
                rest = F.regexp_replace(rest, f" {' '.join(longer)}(?= )", "")
        met.append(F.when(rest.contains(f" {' '.join(names)} "), F.lit(licence)))
    stated = F.transform("known", lambda at: at["licence"])
    found = found.withColumn("met", F.array_compact(F.concat(F.array(*met), stated)))
    return found.groupBy("doc_id", "row").agg(
        F.max_by("names", F.struct(F.size("names"), -F.col("cut"))).alias("sentences"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("met")))).alias("licences"),
    ).drop("row")
