"""Collocations by Toivonen's method: a sample proposes phrases, full passes count them and their border.

A phrase can only be frequent if both phrases that leave out its first or its last word are. The
sample proposes phrases that are probably frequent; a pass over all texts then counts these and their
negative border, the phrases that occur and would be next. If one of the border turns out to be
frequent, longer phrases may have been missed, and another pass counts what it opens up, until none is
left. What the sample holds thus decides how many passes are needed, never what is found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.tables import shuffle_partitions, stored

#: Words of the longest phrase.
LONGEST = 5
#: One text in so many is in the sample.
SAMPLE = 10
#: Share of its expected count in the sample with which a phrase is proposed.
LOWERED = 0.5
#: Bits of a set for each of its phrases, and the powers of two between which its size lies. A phrase
#: sets two bits; those that are in by chance cost time, not correctness.
BITS_EACH, LEAST_POWER, MOST_POWER = 32, 16, 27
#: Bytes of text that are worked on at a time.
CHUNK = 4_000_000
#: Marks of pieces become line ends and tabs spaces.
MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
#: Hash that stands for the end of a piece.
PIECE_END = 0
#: A number for each byte, none for a space, and the factors of a byte by its place in the word.
BYTES = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64) * (np.arange(256) != 32)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """(starts, hashes) of the words of a text of one language and of its line ends, which are ``PIECE_END``."""
    letters = np.frombuffer(text, np.uint8)
    ends = letters == 10
    inside = (letters != 32) & ~ends
    starts = np.flatnonzero(np.r_[inside[:1], inside[1:] & ~inside[:-1]] | ends)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    sizes = np.diff(np.r_[starts, len(letters)])
    place = np.arange(starts[0], len(letters)) - np.repeat(starts, sizes)
    factors = np.cumprod(np.full(sizes.max(), FACTOR))
    hashes = np.add.reduceat(BYTES[letters[starts[0] :]] * factors[place], starts - starts[0])
    hashes = (hashes ^ hashes >> np.uint64(32) ^ np.uint64(xxhash.xxh64_intdigest(lang.encode()))) * FACTOR | np.uint64(1)
    hashes[ends[starts]] = PIECE_END
    return starts, hashes


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes, np.ndarray, np.ndarray]]:
    """(language, text, ends, sources): texts in lower case, one after the other, each with a final line end.

    ``ends`` has the end of each text and ``sources`` its own hash.
    """
    held: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()

    def joined(lang: str) -> tuple[str, bytes, np.ndarray, np.ndarray]:
        texts = held.pop(lang)
        ends = np.cumsum([len(text) + 1 for text in texts])
        return lang, b"\n".join([*texts, b""]), ends, np.array([xxhash.xxh32_intdigest(text) for text in texts], np.int64)

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            held.setdefault(lang, []).append((text.as_py() or b"").lower().translate(MARKS))
            sizes[lang] += len(held[lang][-1]) + 1
            if sizes[lang] >= CHUNK:
                yield joined(lang)
                del sizes[lang]
    for lang in [*held]:
        yield joined(lang)


def _within(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each phrase is in a set: whether both of its bits are set."""
    power = len(bits).bit_length() + 5
    places = hashes >> np.uint64(64 - power), hashes >> np.uint64(5) & np.uint64(2**power - 1)
    return np.logical_and.reduce([bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) for place in places]).astype(bool)


def phrase_set(phrases: DataFrame, earlier: np.ndarray | None = None) -> np.ndarray:
    """The set of the hashes in ``phrases`` (phrase), a row of bits; with ``earlier``, a set as large as that and its phrases too."""
    if earlier is None:
        power = min(max((phrases.count() * BITS_EACH).bit_length(), LEAST_POWER), MOST_POWER)
        earlier = np.zeros(2**power // 64, np.uint64)
    power, hashed = len(earlier).bit_length() + 5, F.col("phrase")
    places = F.explode(F.array(F.shiftrightunsigned(hashed, 64 - power), F.shiftrightunsigned(hashed, 5).bitwiseAND(2**power - 1))).alias("place")
    words = phrases.select(places).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits"))
    found, bits = words.toArrow(), earlier.copy()
    bits[found["word"].to_numpy()] |= found["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return bits


def _phrases(words: np.ndarray, known: np.ndarray | None, counted: np.ndarray | None, longest_known: int, lengths: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, starts, hashes) of the phrases to count: those both of whose shorter phrases are ``known``.

    ``known`` holds phrases of up to ``longest_known`` words; longer ones count as known. Phrases whose
    shorter phrases, down to single words, were all ``counted`` before are left out.
    """
    starts, hashes = np.flatnonzero(words), words[words != PIECE_END]
    before = np.full(len(starts), counted is not None)
    for length in range(1, lengths.stop):
        if length in lengths:
            yield length, starts[~before], hashes[~before]
        if length + 1 == lengths.stop:
            break
        if known is not None and length <= longest_known:
            inside = _within(hashes, known)
            starts, hashes, before = starts[inside], hashes[inside], before[inside]
        if counted is not None:
            # A phrase can be in the set by chance; it was only counted if its own shorter phrases were in too.
            before &= _within(hashes, counted)
        following = np.flatnonzero(np.diff(starts) == 1)
        before = before[following] & before[following + 1]
        starts = starts[following]
        hashes = (hashes[following] ^ hashes[following] >> np.uint64(29)) * FACTOR + words[starts + length]
        hashes ^= hashes >> np.uint64(32)


def _count(texts: DataFrame, lengths: range, known: np.ndarray | None = None, counted: np.ndarray | None = None, longest_known: int = LONGEST) -> DataFrame:
    """(phrase, length, n): how often each phrase that ``_phrases`` gives occurs, by hash."""
    spark = texts.sparkSession
    sets = [None if bits is None else spark.sparkContext.broadcast(bits) for bits in (known, counted)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = [None if one is None else one.value for one in sets]
        for lang, text, ends, sources in _chunks(batches):
            begins, words = word_hashes(text, lang)
            for length, starts, hashes in _phrases(words, *bits, longest_known, lengths):
                phrases, first, n = np.unique(hashes, return_index=True, return_counts=True)
                source = sources[np.searchsorted(ends, begins[starts[first]], "right")]
                columns = [phrases.view(np.int64), np.full(len(n), length, np.int8), n.astype(np.int64), source]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["phrase", "length", "n", "source"])

    counts = texts.mapInArrow(count, "phrase long, length byte, n long, source long")
    return counts.groupBy("phrase", "length").agg(F.sum("n").alias("n"), F.min("source").alias("source"))


def _spelled(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """(lang, phrase, words, n): the ``frequent`` phrases in words, and each language's number of words under phrase null.

    Each phrase is spelled out by the text that is its source, so a common one is not sent by every task.
    """
    pair = F.col("phrase").bitwiseXOR(F.shiftleft("source", 32)).bitwiseXOR(F.col("source")).alias("phrase")
    sets = [texts.sparkSession.sparkContext.broadcast(phrase_set(phrases)) for phrases in (frequent, frequent.select(pair))]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pairs = (one.value for one in sets)
        for lang, text, ends, sources in _chunks(batches):
            begins, hashes = word_hashes(text, lang)
            begins = np.r_[begins, len(text)]
            rows = [(None, None, 0, int((hashes != PIECE_END).sum()))]
            for length, starts, found in _phrases(hashes, known, None, LONGEST, range(1, LONGEST + 1)):
                source = sources[np.searchsorted(ends, begins[starts], "right")].view(np.uint64)
                inside = _within(found ^ source << np.uint64(32) ^ source, pairs)
                phrases, first = np.unique(found[inside], return_index=True)
                at = starts[inside][first]
                for phrase, start, end in zip(phrases.view(np.int64).tolist(), begins[at].tolist(), begins[at + length].tolist(), strict=True):
                    rows.append((phrase, b" ".join(word for word in text[start:end].split(b" ") if word), length, None))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.int32(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows)), *columns], ["lang", "phrase", "text", "words", "n"])

    found = stored(texts.mapInArrow(spell, "lang string, phrase long, text binary, words int, n long"), "spelled-phrases")
    spelled = found.where("phrase is not null").groupBy("phrase").agg(F.min(F.struct("lang", "text", "words")).alias("s"))
    spelled = spelled.join(frequent.select("phrase", "n"), "phrase").select("s.lang", F.col("s.text").cast("string").alias("phrase"), "s.words", "n")
    sizes = found.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    return spelled.unionByName(sizes.select("lang", F.lit(None).cast("string").alias("phrase"), F.lit(0).alias("words"), "n"))


def frequent_phrases(documents: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, words, n): phrases of up to ``LONGEST`` words that occur ``least`` times in a language or more.

    ``documents`` has text and lang; rows without a language count as ``und``, null texts as empty.
    Phrases lie within pieces between ``.,;:!?`` and line ends. A row without phrase has the language's
    number of words. Phrases are told apart by 64-bit hash.
    """
    lang = F.coalesce("lang", F.lit("und")).alias("lang")
    texts = documents.select(lang, F.col("text").cast("binary").alias("text"))
    sample = texts.where(F.pmod(F.xxhash64("text", "lang"), F.lit(SAMPLE)) == 0)
    expected = F.lit(max(2.0, LOWERED * least / SAMPLE))
    short = stored(_count(sample, range(1, 3)).where(F.col("n") >= expected), "proposed-phrases")
    long = stored(_count(sample, range(3, LONGEST + 1), phrase_set(short), longest_known=2).where(F.col("n") >= expected), "proposed-phrases")
    proposed, counted, frequent = phrase_set(short.union(long)), None, None
    while True:
        found = stored(_count(texts, range(1, LONGEST + 1), proposed, counted).where(F.col("n") >= least), "frequent-phrases")
        frequent = found if frequent is None else frequent.union(found)
        opened, counted = phrase_set(found.where(F.col("length") < LONGEST), proposed), proposed
        if np.array_equal(opened, proposed):
            break
        proposed = opened
    return stored(_spelled(texts, frequent), "phrases")



def collocations(documents: DataFrame, least: int = 100, absorbed: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two to ``LONGEST`` words by how much they exceed chance.

    A phrase that occurs ``a`` times is cut in two after each of its words; with ``l`` and ``r``
    occurrences of the parts among ``n`` words, the cut scores 1000 * a * n / (l * r), rounded down. The
    lowest cut counts. A phrase that stands inside a longer one in ``absorbed`` percent of its
    occurrences or more is left out. Ties go to the more frequent phrase, then by bytes. See
    ``frequent_phrases`` for what counts as a phrase.
    """
    phrases = frequent_phrases(documents, least)
    sizes = phrases.where("phrase is null").select("lang", F.col("n").alias("size"))
    phrases = phrases.where("phrase is not null").select("lang", "phrase", "words", "n")
    candidates = phrases.where("words > 1").withColumn("parts", F.split("phrase", " "))
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.array_join(F.slice("parts", F.lit(1), F.col("cut")), " "))
    cuts = cuts.withColumn("right", F.array_join(F.slice("parts", F.col("cut") + 1, F.size("parts")), " "))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(1000 * cast(a as decimal(38,0)) * size) div (cast(l as decimal(38,0)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r", F.col("size").alias("n"))).alias("lowest")
    scored = cuts.join(F.broadcast(sizes), "lang").groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.*")

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice("parts", at, size), " "))))
    inside = candidates.where("words > 2").select("lang", F.explode(spans).alias("phrase"), F.col("n").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = scored.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))

    # The best of each bucket first, so that no task has to order a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    buckets = left.withColumn("bucket", F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(documents.sparkSession))))
    best = buckets.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "bucket").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
