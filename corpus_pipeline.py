"""From a folder with the tables documents and benchmark to packed training sequences.

Each stage takes (spark, documents, folder). ``run`` writes what a stage returns and reads it back
for the next one, so a lost executor never costs more than the stage at work. All stages but the
last keep the columns of documents, whatever they are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.decontamination import mark_contamination
from isotherm.llm.lines import without_repeated_lines
from isotherm.llm.packing import pack_documents
from isotherm.llm.quality import judge
from isotherm.llm.simhash import near_duplicates
from isotherm.llm.tables import broadcast_up_to, stored
from isotherm.llm.tokens import EncoderSource, tokenizer_file


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or whose source mostly fails them."""
    judged = judge(documents.select(F.struct("*").alias("document"), "source", "text"), "source")
    return judged.where("kept").select("document.*")


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take lines that repeat an earlier one out of the texts; every document stays."""
    return without_repeated_lines(documents).withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def _numbered(documents: DataFrame) -> DataFrame:
    """``row`` and ``document``: rows told apart by number, since ids may be missing or repeated."""
    return stored(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(broadcast_up_to(dropped, 1_000_000), "row", "left_anti").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    numbered = _numbered(documents)
    key = F.struct(F.col("document.doc_id").alias("doc_id"), "row").alias("doc_id")
    found = near_duplicates(numbered.select(key, F.col("document.text").alias("text")), shingle=3, max_bits=3)
    return _without(numbered, found.where("doc_id.row != component_id.row").select("doc_id.row"))


def drop_contaminated_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    Rows are told apart by the hash of id and text, since equal rows get the same verdict.
    """
    hashed = documents.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("document"))
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = mark_contamination(hashed.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text")), items)
    return _without(hashed, found.where("n_hit > 0").select(F.col("doc_id").alias("row")))


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in as few sequences of 1024 tokens as possible."""
    return pack_documents(documents, EncoderSource(spark, tokenizer_file("byte_bpe_50k.json"), end_id=2), 1024)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``: the packed pieces of what is left."""
    documents = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.lower().replace(" ", "-"))
    return documents
