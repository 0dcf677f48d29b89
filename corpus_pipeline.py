"""From raw documents to packed training sequences, in stages that each read the one before.

Every stage but the last keeps the columns of ``documents``; its result is written as Parquet in
the shared checkpoint folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm import decontaminate, exact_dedup, near_dedup, packing, toxicity
from tallyspark.session import staging_path
from tallyspark.sources.tables import read


def _only_kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """One row of each document that ``decisions`` (doc_id, text_key, kept) keeps."""
    kept = decisions.where("kept").select("doc_id", "text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    same = Window.partitionBy("id", "key").orderBy("key")
    return (rows.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left_semi")
            .withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents scored as toxic by a model learnt from labelled documents."""
    model = toxicity.train(read(spark, tables, "documents", "doc_id", "text"), read(spark, tables, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each text."""
    return _only_kept(docs, exact_dedup.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all that are like no other."""
    return _only_kept(docs, near_dedup.near_duplicates(docs))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a benchmark item's text makes up a twentieth of."""
    found = decontaminate.contamination(docs, read(spark, tables, "benchmark")).where("contaminated").select("doc_id", "text_key")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_key"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the documents that are left and pack them into sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        path = staging_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
