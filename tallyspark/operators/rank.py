"""Positions in a total order without moving all rows into one task.

A window with an ORDER BY and no PARTITION BY (global ROW_NUMBER, NTILE, RANK) makes Spark
collect every row in a single partition.  :func:`ordered_index` does the same job in two
passes instead:

1. range-partition the rows on (group, order) and sort inside each partition; every row gets
   its partition id and its ordinal inside the partition; the frame is checkpointed so the
   partition boundaries are fixed even if an executor is lost and work is recomputed;
2. count rows per (partition, group) -- at most a few rows per partition -- turn the counts into
   prefix offsets, and add each row's offset to its ordinal.

Ties in the order must be broken by the caller (always end the order with a unique key), so
the positions are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir

_LOCAL_MASK = (1 << 33) - 1


def ordered_index(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                  num_partitions: int | None = None, pos_col: str = "_pos", size_col: str = "_n") -> DataFrame:
    """Add ``pos_col`` (0-based position within the group in ``order``) and ``size_col`` (group size)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    groups = list(partition_by)
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = (df.repartitionByRange(parts, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))))
    ranged = ranged.checkpoint(eager=True)
    stats = ranged.groupBy("_pid", *groups).agg(F.min("_local").alias("_start"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = (stats.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
                  .withColumn(size_col, F.sum("_cnt").over(Window.partitionBy(*groups))))
    s = stats.select("_pid", *[F.col(g).alias(f"_g_{g}") for g in groups], "_start", "_off", size_col)
    if not groups:
        s = F.broadcast(s)  # one row per partition
    cond = ranged["_pid"] == s["_pid"]
    for g in groups:
        cond = cond & ranged[g].eqNullSafe(s[f"_g_{g}"])
    out = ranged.join(s, cond, "inner")
    return (out.withColumn(pos_col, F.col("_off") + F.col("_local") - F.col("_start"))
               .drop("_pid", "_local", "_start", "_off", *[f"_g_{g}" for g in groups]))


def ntile_of(pos: Column, n: Column, k: int) -> Column:
    """NTILE(k) from a 0-based position among n rows: the first n mod k tiles get one row more."""
    q = F.floor(n / k).cast("long")
    r = (n % k).cast("long")
    big = r * (q + 1)
    tile = F.when(pos < big, F.floor(pos / (q + 1))).otherwise(r + F.floor((pos - big) / q))
    return (tile + 1).cast("int")


def ntile(df: DataFrame, order: Sequence[Column], k: int, out: str = "tile",
          partition_by: Sequence[str] = ()) -> DataFrame:
    """Distributed NTILE(k) over ``order`` (which must end with a unique key)."""
    idx = ordered_index(df, order, partition_by)
    return idx.withColumn(out, ntile_of(F.col("_pos"), F.col("_n"), k)).drop("_pos", "_n")


def ntile_counted(df: DataFrame, value: str, tie: str, k: int, out: str = "tile", descending: bool = False) -> DataFrame:
    """NTILE(k) over ``value``, ties broken by ``tie`` (unique, ascending), for a value that takes few different values.

    Counting the rows of each value tells where in the order they lie.  All rows of a value that
    lies within one tile get that tile; only rows of the at most k - 1 values that a tile border
    cuts are sorted.  Same tiles as :func:`ntile`, but ``df`` is read twice, so stage what is costly.
    """
    order = Window.orderBy(F.col("_value").desc() if descending else F.col("_value").asc())
    counted = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    placed = counted.select("_value", "_rows", F.coalesce(F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
                            F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    tiles = placed.select("_value", "_before", "_all", ntile_of(F.col("_before"), F.col("_all"), k).alias(out),
                          ntile_of(F.col("_before") + F.col("_rows") - 1, F.col("_all"), k).alias("_last"))
    rows = df.join(tiles, F.col(value).eqNullSafe(F.col("_value")))
    cut = ordered_index(rows.where(F.col(out) != F.col("_last")), [F.col(tie)], [value])
    cut = cut.withColumn(out, ntile_of(F.col("_before") + F.col("_pos"), F.col("_all"), k))
    columns = [*df.columns, out]
    return rows.where(F.col(out) == F.col("_last")).select(columns).unionByName(cut.select(columns))


def row_number(df: DataFrame, order: Sequence[Column], out: str = "rank",
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Distributed 1-based ROW_NUMBER, a bigint, over ``order`` (which must end with a unique key)."""
    idx = ordered_index(df, order, partition_by)
    return idx.withColumn(out, F.col("_pos") + 1).drop("_pos", "_n")


def small_rank(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """ROW_NUMBER over a frame already known to be small (a top-k result or a fixed dimension)."""
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank; a per-partition top-k then a merge."""
    return small_rank(df.orderBy(*order).limit(k), order, out)
