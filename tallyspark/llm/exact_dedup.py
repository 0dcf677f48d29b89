"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of a fixed number of characters.  All blocks of the corpus are
sorted, and equal blocks get the same integer name.  Adjacent names of a text are then paired,
the pairs sorted and named in turn, and so on until one name stands for the whole text.  Names
come from comparing contents, never from a hash, so two texts share an identity only if they
are equal.

Blocks are dealt to tasks by ranges of (two checksums, row) and sorted there by checksums and
content, so a block that a third of the corpus shares spreads over many tasks, and the sample that
sets the ranges holds numbers, not text.  A run of equal blocks that crosses a border between
tasks is joined up by comparing their first and last blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir, ship_package
from tallyspark.sources.tables import read

#: Characters in a block.
BLOCK_CHARS = 2048


def _number_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal keys in a sorted partition; a last row tells its first and last key."""
    task, number, first, last = TaskContext.get().partitionId(), -1, None, None
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        new = np.zeros(n, dtype=bool)
        for key in keys:
            column = batch.column(key)
            new[1:] |= pc.not_equal(column.slice(1), column.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        here = [str(batch.column(key)[0].as_py()) for key in keys]
        new[0] = here != last
        numbers = number + np.cumsum(new)
        number, first = int(numbers[-1]), first or here
        last = [str(batch.column(key)[n - 1].as_py()) for key in keys]
        nothing = pa.nulls(n, pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, task, dtype=np.int64)), pa.array(numbers.astype(np.int64)), batch.column("at"), nothing, nothing],
            ["task", "number", "at", "first", "last"])
    if first is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([task]), pa.array([number + 1]), pa.nulls(1, batch.column("at").type),
             pa.array([first], pa.list_(pa.string())), pa.array([last], pa.list_(pa.string()))],
            ["task", "number", "at", "first", "last"])


def named(rows: DataFrame, keys: Sequence[str], ranges: Sequence[str] = ()) -> DataFrame:
    """Give rows with equal ``keys`` the same integer; returns the fields of column ``at`` and ``name``.

    ``ranges`` are columns that follow from the keys and come before them in the order; if given,
    rows are dealt to tasks by them alone.

    ``at`` is a struct whose fields ``row`` and ``pos`` tell the rows apart.  The result is
    checkpointed, so later steps see the same names after the loss of an executor.
    """
    at = rows.schema["at"].dataType.simpleString()
    numbered = (rows.repartitionByRange(*(ranges or keys), "at.row", "at.pos").sortWithinPartitions(*ranges, *keys)
                .mapInArrow(partial(_number_runs, keys=tuple(keys)),
                            f"task long, number long, at {at}, first array<string>, last array<string>")
                .checkpoint(eager=True))
    by_task = Window.orderBy("task")
    borders = (numbered.where("at IS NULL")
               .withColumn("joined", F.coalesce((F.lag("last").over(by_task) == F.col("first")).cast("long"), F.lit(0)))
               .select("task", (F.sum(F.col("number") - F.col("joined")).over(by_task) - F.col("number")).alias("before")))
    # One row per task of the sort, so small enough to broadcast whatever the corpus.
    return (numbered.where("at IS NOT NULL").join(F.broadcast(borders), "task")
            .select("at.*", (F.col("before") + F.col("number")).alias("name")))


def identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: doc_id, text_key, text_sha256, and its identity (blocks, name).

    White space runs count as one space and NULL as empty text.  Documents have equal identities
    exactly if their texts are then equal.  ``row`` tells documents that repeat an id apart.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[ \t-\r]+", " ")
    cut = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                      F.xxhash64(text_col).alias("text_key"), text.alias("text"))
    cut = cut.withColumns({"text_sha256": F.sha2("text", 256),
                           "parts": F.when(F.length("text") > block_chars, F.expr(f"regexp_extract_all(text, '(?s).{{1,{block_chars}}}', 0)"))
                                     .otherwise(F.array("text"))})
    blocks = (cut.select("row", "doc_id", "text_key", "text_sha256", F.size("parts").alias("blocks"), F.posexplode("parts").alias("pos", "block"))
              .withColumn("first", F.col("pos") == 0)
              .select("block", F.struct("row", F.col("pos").cast("long").alias("pos"), "blocks",
                                        *[F.when(F.col("first"), F.col(c)).alias(c) for c in ("doc_id", "text_key", "text_sha256")]).alias("at")))
    level = named(blocks.withColumns({"first_sum": F.xxhash64("block"), "second_sum": F.crc32("block")}), ["block"], ["first_sum", "second_sum"])
    texts = level.where("pos = 0").drop("pos")
    longest = texts.agg(F.max("blocks")).first()[0] or 1
    whole, width = [], 1
    level = level.where("blocks > 1").select("row", "pos", "blocks", "name")
    while width < longest:
        width *= 2
        half = F.col("pos") % 2
        pairs = (level.groupBy("row", "blocks", F.floor(F.col("pos") / 2).alias("pos"))
                 .agg(F.max(F.when(half == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(-1)).alias("right")))
        level = named(pairs.select("left", "right", F.struct("row", "pos", "blocks").alias("at")), ["left", "right"])
        whole.append(level.where(F.col("blocks") <= width).select("row", F.col("name").alias("joined")))
        level = level.where(F.col("blocks") > width)
    if not whole:
        return texts
    joined = whole[0]
    for more in whole[1:]:
        joined = joined.unionByName(more)
    return texts.join(joined, "row", "left").withColumn("name", F.coalesce("joined", "name")).drop("joined")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Find documents with equal texts; returns one row per document.

    Columns: doc_id, keep_id (smallest doc_id with this text), group_size, kept, text_sha256 (of
    the text with single spaces) and text_key (xxhash64 of the text as it is).  Of rows that also
    share the smallest doc_id, one is kept.  A NULL doc_id comes after all others; NULL and empty
    texts are equal.  Other columns are ignored, and an empty table gives an empty result.
    """
    found = identities(docs, id_col, text_col, block_chars)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = found.groupBy("blocks", "name").agg(F.min(order).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return found.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256", "text_key")


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates in the whole ``documents`` table."""
    return exact_duplicates(read(spark, tables, "documents", "doc_id", "text"))
