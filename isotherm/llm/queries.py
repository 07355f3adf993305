"""Corpus jobs over a folder of Parquet tables, with the settings meant for production."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.collocations import collocations
from isotherm.llm.decontamination import mark_contamination
from isotherm.llm.licences import find_licences
from isotherm.llm.lines import with_repeated_lines
from isotherm.llm.packing import pack_documents
from isotherm.llm.passages import without_repeated_passages
from isotherm.llm.planes import read_token_file, write_token_file
from isotherm.llm.quality import judge
from isotherm.llm.sharding import assign_shards
from isotherm.llm.simhash import near_duplicates
from isotherm.llm.tables import new_path
from isotherm.llm.tokens import EncoderSource, tokenizer_file
from isotherm.llm.toxicity import learn_toxicity, score_toxicity
from isotherm.llm.vector_codes import encode_vectors, with_label_errors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("link")
    )
    return assign_shards(documents, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a ten-word passage of a benchmark item."""
    found = mark_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' counts and the verdict on each document, its source taken as its host."""
    return judge(_table(spark, folder, "documents").select("doc_id", "source", "text"), "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: three-word shingles, three bits."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of lines and the places of those that repeat an earlier line of the corpus."""
    found = with_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines")
    repeated = F.coalesce("repeated_lines", F.array().cast("array<int>"))
    return found.select("doc_id", lines, F.size(repeated).cast("long").alias("n_repeated"), repeated.alias("repeated_lines"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents in byte planes, and return where each one lies in the files."""
    path = new_path(spark, "token-ids")
    write_token_file(_table(spark, folder, "documents"), EncoderSource(spark, tokenizer_file("word_bpe_49k.json"), end_id=1), path)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    source = EncoderSource(spark, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return pack_documents(_table(spark, folder, "documents"), source, 1024)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and the licences they state, for each document that holds any."""
    return find_licences(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    found = without_repeated_passages(_table(spark, folder, "documents"), 13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings as 16 codes of 64 entries each, with their squared errors."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    codes, codebooks = encode_vectors(vectors, parts=16, entries=64, rounds=2)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    digits = F.array_join(F.transform("code", lambda index: F.lower(F.lpad(F.hex(index), 2, "0"))), "")
    return with_label_errors(codes).select("vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids, by checksum, is held out: their labels are not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = _table(spark, folder, "documents")
    model = learn_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most telling phrases of each language among those that occur a hundred times."""
    return collocations(_table(spark, folder, "documents"), least=100, absorbed=100, top=2000)
