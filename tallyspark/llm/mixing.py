"""Mix the sources of a corpus to target weights by systematic sampling.

A source's documents stand in a line, each as wide as its expected copies. Marks one unit apart, moved
by one random offset per source, are laid along the line; a document is taken once for each mark
on it, so as often as expected, rounded up or down. The longest documents stand in the middle and ever
shorter ones towards both ends. Neighbours are then alike, so that one taken for another hardly changes the words
taken, and the offset favours neither long nor short documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.rank import ordered_index
from tallyspark.session import staging_path
from tallyspark.sources.tables import read

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A source is read at most this many times over.
MOST_COPIES = 3

#: Places along the line are whole numbers of this fraction of a copy, so that no rounding can add a copy.
_UNIT_BITS = 24


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add each source's ``target`` to one row per source (source, source_size).

    All sizes together are shared by weight. No target exceeds ``most_copies`` times the source's
    size; what is above is shared among the others, again by weight. Each pass is one aggregate
    over the sources and settles at least one more of them.
    """
    placed = ordered_index(sizes, [F.col("source").isNull(), F.col("source")])
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("_pos") % len(weights) + 1).cast("int"))
    weighed = placed.withColumns({"weight": weight, "limit": F.col("source_size") * most_copies}).drop("_pos", "_n")
    path = staging_path(sizes.sparkSession, "source-weights")
    weighed.write.parquet(path)
    weighed = sizes.sparkSession.read.parquet(path)
    per_weight, settled = 0.0, -1
    while True:
        full = F.col("limit") <= F.col("weight") * F.lit(per_weight)
        now = weighed.agg(F.count_if(full).alias("full"), F.sum("source_size").alias("all"), F.sum(F.when(full, F.col("limit"))).alias("limits"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        if now["full"] == settled or not now["weights"]:
            break
        settled, per_weight = now["full"], (now["all"] - (now["limits"] or 0)) / now["weights"]
    return weighed.select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(per_weight)).alias("target"))


def draw_copies(sized: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: rows (doc_id, source, size), with source_size, target and copies added.

    The same rows and seed give the same copies, however the table is partitioned. Rows that repeat
    a document stand for documents of their own. NULL is a source like any other, the last one. Documents of size 0
    may be copied but add nothing.
    """
    path = staging_path(sized.sparkSession, "document-sizes")
    sized.select("doc_id", "source", "size").write.parquet(path)
    sized = sized.sparkSession.read.parquet(path)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    unit = 1 << _UNIT_BITS
    rates = targets.select(F.col("source").alias("of"), "source_size", "target",
                           F.coalesce(F.floor(F.try_divide("target", "source_size") * unit), F.lit(0)).alias("rate"),
                           F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(unit)).alias("offset"))
    ranked = ordered_index(sized, [F.col("size").desc(), F.col("doc_id")], ["source"])
    middle, step = F.floor((F.col("_n") - 1) / 2), F.floor((F.col("_pos") + 1) / 2)
    line = ranked.withColumn("place", F.when(F.col("_pos") % 2 == 0, middle - step).otherwise(middle + step))
    # All documents of a source expect the same number of copies, so the expected copies before one are its place times that.
    marks = lambda place: F.shiftright(place * F.col("rate") + F.col("offset"), _UNIT_BITS)
    return line.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", (marks(F.col("place") + 1) - marks(F.col("place"))).alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of words of each document; NULL text has none."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"^[\x20\x09-\x0D]++", "")
    words = F.length(F.regexp_replace(text, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")).cast("long")
    return docs.select("doc_id", "source", words.alias("size"))


def reading_list(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: doc_id and source, one row for each time that a document is to be read."""
    drawn = draw_copies(document_sizes(docs), **options).where(F.col("copies") > 0)
    return drawn.select("doc_id", "source", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What the mix takes of each document, in words."""
    drawn = draw_copies(document_sizes(read(spark, tables, "documents", "doc_id", "text", "source")))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
