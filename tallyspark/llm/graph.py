"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    others = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map each linked node ``a`` to ``b``, the smallest node it is connected with.

    ``links`` has integer columns a and b.  Smallest nodes themselves and nodes without links
    have no row.  Every step is a minimum per node and a join, so a node with very many links is
    never gathered in one place; the number of rounds grows with the logarithm of the longest path.
    """
    checkpoint_dir(links.sparkSession)
    current, before = links.select("a", "b").where("a <> b").checkpoint(eager=True), None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            return current
        current, before = _to_smallest_below(_to_smallest_neighbour(current)).checkpoint(eager=True), seen
