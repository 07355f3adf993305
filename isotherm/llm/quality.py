"""Quality rules per document, and verdicts on whole hosts from the share of their failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.tables import broadcast_up_to, stored
from isotherm.llm.words import WHITE_SPACE, split_words

#: Fewest words of a document that passes.
MIN_WORDS = 50
#: Largest share of words in repeated three-word windows, in percent.
MAX_REPEATED = 50
#: A host is turned down when its shrunk failure rate is higher.
MAX_HOST_FAILURES = 0.5


def _repeated_words(words: str) -> list[tuple[str, Column]]:
    """Steps, each using the one before, that count the words in three-word windows found twice or more.

    Windows are compared by 64-bit hash; equal ones are neighbours after sorting.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    by_hash = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )

    def repeated(entry: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get("_by_hash", k - 1)["h"])
        return F.coalesce(before == entry["h"], F.lit(False)) | F.coalesce(F.get("_by_hash", k + 1)["h"] == entry["h"], F.lit(False))

    starts = F.array_sort(F.transform(F.filter("_by_hash", repeated), lambda entry: entry["i"]))
    new_words = F.transform("_starts", lambda start, k: F.least(F.lit(3), F.coalesce(F.get("_starts", k + 1) - start, F.lit(3))))
    total = F.aggregate(new_words, F.lit(0), lambda total, n: total + n)
    return [("_windows", windows), ("_by_hash", by_hash), ("_starts", starts), ("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))]


def rule_counts(documents: DataFrame) -> DataFrame:
    """Add the counts that the rules use, and ``base_failed``, to rows with ``text``.

    Null counts as an empty text, which has no words and so fails.
    """
    text = F.coalesce("text", F.lit(""))
    out = documents.withColumn("_words", split_words(text))
    for name, step in _repeated_words("_words"):
        out = out.withColumn(name, step)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = (
        out.withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace(text, WHITE_SPACE, "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return out.withColumn("base_failed", failed).drop("_words", "_windows", "_by_hash", "_starts", "_lines")


def host_verdicts(counted: DataFrame, host: str) -> DataFrame:
    """(host, n, failed, failure_rate, host_failed) from rows with ``base_failed``.

    The prior is the beta distribution whose mean and variance are those of the hosts' rates, less
    the variance that rates of so few documents have by chance. A host's rate is the mean of that
    prior after seeing its documents, so a small host is judged mostly by what is usual.
    Documents without a host (null) are not judged.
    """
    hosts = stored(
        counted.where(F.col(host).isNotNull())
        .groupBy(host)
        .agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")),
        "hosts",
    )
    rate = F.col("failed") / F.col("n")
    mean, variance, by_chance = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n"))).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    spread = max((variance or 0.0) - mean * (1 - mean) * (by_chance or 0.0), 1e-6)
    weight = max(mean * (1 - mean) / spread - 1, 1.0)
    shrunk = (F.col("failed") + mean * weight) / (F.col("n") + weight)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_failed", shrunk > MAX_HOST_FAILURES)


def judge(documents: DataFrame, host: str) -> DataFrame:
    """Rows with the rules' counts, ``base_failed`` and ``kept``.

    A document is kept if it passes the rules and its host is not turned down. The counted rows,
    with all columns of ``documents``, are stored once, since the hosts' rates need all of them.
    """
    counted = stored(rule_counts(documents), "rule-counts")
    verdicts = host_verdicts(counted, host).where("host_failed").select(host, "host_failed")
    judged = counted.join(broadcast_up_to(verdicts, 100_000), host, "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("host_failed").isNull()).drop("host_failed")
