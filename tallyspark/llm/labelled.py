"""Choosing labelled training rows, shared by the document classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on at most; all documents are scored.
TRAINING_ROWS = 30_000
#: One document in so many is held out from training.
HELD_OUT_ONE_IN = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_ONE_IN == 0, F.lit(True))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str, most: int) -> DataFrame:
    """Texts with a 0/1 ``label`` that aren't held out, at most ``most``, picked by a hash of their id.

    ``half`` splits them in two.  The chosen ids are broadcast: their number is bounded by ``most``.
    """
    chosen = (labels.select(F.col(id_col).alias("doc_id"), F.col(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return (texts.join(F.broadcast(chosen), "doc_id")
            .select("text", "label", (F.xxhash64("doc_id", F.lit("half")) % 2 == 0).alias("half")))
