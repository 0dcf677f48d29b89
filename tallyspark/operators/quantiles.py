"""Exact quantiles with linear interpolation, computed without gathering a group in one task.

Position (n - 1) * p, 0-based, between order statistics -- the rule of numpy's default, of
Spark's ``percentile`` and of DuckDB's ``quantile_cont``.  Equal values are counted first, so a
value that most rows share is one row of the sort.  The counted values are range-partitioned and
added up within partitions; the partitions' totals then give every value its place in the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir


def value_positions(df: DataFrame, value: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct value ``_v``: its rows ``_rows``, the 0-based position ``_at`` of the first, and the group's ``_n``."""
    checkpoint_dir(df.sparkSession)
    groups = list(group_by)
    counted = (df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
               .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_rows")))
    ranged = counted.repartitionByRange(*groups, "_v").withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    inside = Window.partitionBy("_pid", *groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_pid", *groups).agg(F.sum("_rows").alias("_part"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("_pid").alias("_p"), *[F.col(g).alias(f"_g_{g}") for g in groups],
                           F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_off"), F.sum("_part").over(Window.partitionBy(*groups)).alias("_n"))
    same = F.col("_pid") == F.col("_p")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    return (ranged.withColumn("_local", F.coalesce(F.sum("_rows").over(inside), F.lit(0))).join(totals, same)
            .select(*groups, "_v", "_rows", (F.col("_off") + F.col("_local")).alias("_at"), "_n"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], group_by: Sequence[str] = (),
                    names: Sequence[str] | None = None) -> DataFrame:
    """One row per group with ``n`` and one double column per probability."""
    names = list(names) if names is not None else [f"q{int(round(p * 100))}" for p in probs]
    placed = value_positions(df, value, group_by)
    aggs = [F.first("_n").alias("n")]
    for i, p in enumerate(probs):
        low = F.floor((F.col("_n") - 1) * F.lit(float(p)))
        for side, at in (("lo", low), ("hi", low + 1)):
            aggs.append(F.max(F.when((F.col("_at") <= at) & (at < F.col("_at") + F.col("_rows")), F.col("_v"))).alias(f"_{side}{i}"))
    agg = placed.groupBy(*group_by).agg(*aggs)
    cols = [F.col(g) for g in group_by] + [F.col("n")]
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        frac = h - F.floor(h)
        lo, hi = F.col(f"_lo{i}"), F.coalesce(F.col(f"_hi{i}"), F.col(f"_lo{i}"))
        cols.append((lo + frac * (hi - lo)).alias(names[i]))
    return agg.select(*cols)
