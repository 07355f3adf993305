"""Token files and packed sequences against encoding whole texts with the tokenizer itself."""

from __future__ import annotations

import random
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from isotherm.llm.packing import cut_documents, pack_documents, packing_plan
from isotherm.llm.planes import from_planes, read_token_file, to_planes, write_token_file
from isotherm.llm.tokens import Encoder, EncoderSource, tokenizer_file

FILES = {"word_bpe_49k.json": 1, "byte_bpe_50k.json": 2}


def _whole(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, FILES[name]], "<u4").tobytes()


def test_special_tokens_get_their_ids(spark):
    source = EncoderSource(spark, tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert np.frombuffer(source.encoder().document("a <|endoftext|> b"), "<u4").tolist() == [320, 49407, 321, 1]


def _texts():
    rng = random.Random(2)
    parts = ["word", "É", "é", "́", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "​", "'s", "don't", "12", "<|endoftext|>", "end.\nNext,", "a\nb", ".", "?!", "Ā", "ªµº", "ÀÖØöøÿß×÷", "ELSEwhere", "reelection's", "ΑΣ", "İ", "🙂", "...", "\x00", " "]
    return [None, "", " ", " a ", "x" * 5000, *("".join(rng.choice(parts) + rng.choice(("", " ")) for _ in range(rng.randint(1, 30))) for _ in range(1500))]


@pytest.mark.parametrize("name", FILES)
def test_parts_give_the_ids_of_the_whole_text(spark, data_dir, name):
    whole = _whole(name)
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encoder = Encoder(file.read(), FILES[name])
    stored = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect()
    for text in [*_texts(), *(row.text for row in stored)]:
        assert encoder.document(text) == whole(text), repr(text)


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    rng = np.random.default_rng(1)
    for n in (1, 7, 8, 1001):
        ids = rng.integers(0, 2**32, n, dtype=np.uint32).tobytes()
        planes = to_planes(ids, bits)
        assert len(planes) == (32 if bits else 4) and from_planes(planes, n, bits) == ids


@pytest.mark.parametrize("bits", [False, True])
def test_token_file(spark, data_dir, bits):
    documents = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    documents += [(900, None), (800, ""), (700, "very long " * 80_000)]
    path, whole, expected, start = tempfile.mkdtemp(prefix="run-") + "/ids", _whole("word_bpe_49k.json"), [], 0
    for doc_id, text in sorted(documents, key=lambda row: row[0]):
        expected.append((doc_id, start, len(whole(text)) // 4, whole(text)))
        start += expected[-1][2]
    random.Random(1).shuffle(documents)
    write_token_file(spark.createDataFrame(documents, "doc_id long, text string"), EncoderSource(spark, tokenizer_file("word_bpe_49k.json"), 1), path, bits)
    assert sorted(map(tuple, read_token_file(spark, path).collect())) == expected


def test_packed_documents(spark, data_dir):
    documents = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    documents += [(1000 + i, None) for i in range(300)] + [(2000, "very long " * 9000)]
    source = EncoderSource(spark, tokenizer_file("byte_bpe_50k.json"), 2)
    rows = pack_documents(spark.createDataFrame(documents, "doc_id long, text string"), source, 1024).collect()
    whole, pieces, sequences = _whole("byte_bpe_50k.json"), defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in documents:
        ids, start = whole(text), 0
        found = sorted(pieces.pop(doc_id), key=lambda row: row.piece)
        assert [row.piece for row in found] == list(range(-(-len(ids) // 4096)))
        for row in found:
            assert row.start == start and (row.length == 1024 or row.piece == 0)
            start += row.length
            assert zlib.crc32(ids[4 * row.start : 4 * start]) == row.ids_crc32
        assert 4 * start == len(ids)
    assert not pieces
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1.02 * sum(row.length for row in rows) / 1024 + 1


def test_plan_uses_every_piece():
    rng = np.random.default_rng(4)
    for top in (3, 60, 1000):
        counts = np.bincount(rng.integers(1, 1025, top), minlength=1025) * rng.integers(0, 50, 1025)
        used = np.zeros_like(counts)
        for sequences, held in packing_plan(counts):
            assert sum(length * n for length, n in held.items()) <= 1024
            for length, n in held.items():
                used[length] += sequences * n
        assert np.array_equal(used, counts)


def test_empty_table(spark):
    empty, source = spark.createDataFrame([], "doc_id long, text string"), EncoderSource(spark, tokenizer_file("byte_bpe_50k.json"), 2)
    assert cut_documents(empty, source, 8).collect() == [] == pack_documents(empty, source, 8).collect()
    path = tempfile.mkdtemp(prefix="run-") + "/ids"
    write_token_file(empty, source, path)
    assert read_token_file(spark, path).collect() == []
