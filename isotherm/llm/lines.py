"""Lines that repeat, exactly or within a few edits, across all documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.cells import dealt, gathered, in_blocks, links_in_cells
from isotherm.llm.components import components
from isotherm.llm.edits import Lines, segment_probes
from isotherm.llm.numbering import with_own_ids
from isotherm.llm.tables import broadcast_up_to, shuffle_partitions, stored

#: Insertions, deletions or changes of a character between two lines that count as one; at most 3.
MAX_EDITS = 2
#: Characters of the shortest line that may differ from what it repeats; a few edits make another word of a shorter one.
MIN_CHARS = 20
#: A line with more than white space in it.
NOT_BLANK = r"\S"


def _looked_up(documents: DataFrame, min_chars: int, max_edits: int) -> DataFrame:
    """(cell, member, home): each line, by its hash, under its own segments and those it may share."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = {line for text in batch.column(0) for line in (text.as_py() or "").split("\n") if len(line) >= min_chars}
            cells, homes, members, counts = [], [], [], []
            for line in lines:
                raw, probes = line.encode("utf-32-le"), segment_probes(len(line), min_chars, max_edits)
                cells += [xxhash.xxh64_intdigest(raw[4 * start : 4 * end], seed) for seed, start, end, _ in probes]
                homes += [home for _, _, _, home in probes]
                members.append(xxhash.xxh64_intdigest(line.encode(), 42))
                counts.append(len(probes))
            members = np.repeat(np.array(members, np.uint64), np.array(counts, np.int64)).view(np.int64)
            cells = np.array(cells, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(members), pa.array(np.array(homes, bool))], ["cell", "member", "home"])

    return documents.select("text").mapInArrow(placed, "cell long, member long, home boolean")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct rows of the cells that hold a home row and another line."""
    found = [batch for batch in batches if batch.num_rows]
    if not found:
        return
    table = pa.Table.from_batches(found)
    cell, member, home = (table[name].to_numpy() for name in ("cell", "member", "home"))
    order = np.lexsort([~home, member, cell])
    cell, member, home = cell[order], member[order], home[order]
    new_cell = np.r_[True, cell[1:] != cell[:-1]]
    new_row = new_cell | np.r_[True, member[1:] != member[:-1]]
    cell, member, home, new_cell = cell[new_row], member[new_row], home[new_row], new_cell[new_row]
    group = np.cumsum(new_cell) - 1
    shared = (np.bincount(group) > 1) & (np.bincount(group, home) > 0)
    kept = shared[group]
    yield pa.RecordBatch.from_arrays([pa.array(cell[kept]), pa.array(member[kept]), pa.array(home[kept])], ["cell", "member", "home"])


def near_lines(documents: DataFrame, min_chars: int = MIN_CHARS, max_edits: int = MAX_EDITS) -> DataFrame:
    """(left, right) links, by the XXH64 of lines, that connect all different lines within ``max_edits``."""
    spark = documents.sparkSession
    looked_up = _looked_up(documents, min_chars, max_edits).repartition(shuffle_partitions(spark), "cell")
    shared = stored(looked_up.mapInArrow(_shared, looked_up.schema), "shared-segments")
    wanted = stored(shared.select("member").distinct(), "shared-lines")
    lines = documents.select(F.explode(F.split("text", "\n")).alias("line")).where(F.length("line") >= min_chars)
    lines = lines.select(F.xxhash64("line").alias("member"), "line").join(broadcast_up_to(wanted, 1_000_000), "member", "left_semi")
    lines = stored(lines.groupBy("member").agg(F.max("line").alias("line")), "line-texts")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (table := gathered(batches)) is not None:
            texts = Lines(table["line"].to_pylist())
            yield links_in_cells(table, lambda i, j: texts.within(i, j, max_edits))

    return dealt(in_blocks(shared).join(lines, "member")).mapInArrow(compared, "left long, right long")


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, max_edits: int = MAX_EDITS) -> DataFrame:
    """(doc_id, repeated): the places, from 0, of a document's lines that repeat an earlier line.

    Earlier means a smaller doc_id, or the same one and a smaller place. Lines are one if links of
    at most ``max_edits`` edits lead from one to the other; those under ``min_chars`` characters
    only repeat exact copies, or nothing if they are blank. Lines are told apart by 64-bit hash.
    Rows with the same doc_id count as one document; null texts have no lines. Documents without
    repeats are not returned.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    same = components(near_lines(documents, min_chars, max_edits), "left", "right")
    places = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(F.col("line").rlike(NOT_BLANK) | (F.length("line") >= min_chars))
    places = stored(places.select("doc_id", "place", F.xxhash64("line").alias("node")), "line-places")
    places = places.join(same, "node", "left").select(F.struct("doc_id", "place").alias("at"), F.coalesce("component", "node").alias("line"))
    first = places.groupBy("line").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (
        places.join(first, "line")
        .where(F.col("at") > F.col("first"))
        .groupBy(F.col("at.doc_id").alias("doc_id"))
        .agg(F.array_sort(F.collect_set("at.place")).alias("repeated"))
    )


def with_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, max_edits: int = MAX_EDITS) -> DataFrame:
    """Every row of ``documents`` with ``repeated_lines``, as ``repeated_lines`` finds them; null where there are none.

    Of rows with the same doc_id, each keeps its own lines, and later ones repeat earlier ones.
    """
    rows = with_own_ids(documents, "_own_id")
    found = repeated_lines(rows.select(F.col("_own_id").alias("doc_id"), "text"), min_chars, max_edits)
    found = found.select(F.col("doc_id").alias("_own_id"), F.col("repeated").alias("repeated_lines"))
    return rows.join(found, "_own_id", "left").drop("_own_id")


def without_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, max_edits: int = MAX_EDITS) -> DataFrame:
    """``documents`` with all lines but the first of their kind taken out of ``text``; no row goes."""
    packed = documents.select("doc_id", "text", F.struct("*").alias("_document"))
    found = with_repeated_lines(packed, min_chars, max_edits)
    kept = F.filter(F.split("text", "\n"), lambda line, place: ~F.array_contains("repeated_lines", place))
    text = F.when(F.col("repeated_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return found.select(*[text.alias(name) if name == "text" else F.col("_document").getField(name).alias(name) for name in documents.columns])
