"""Till exports that were loaded twice: keep each sold unit once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unique_units(rows: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Unit rows without those that repeat a row landed at most ``within_seconds`` before them.

    Rows repeat each other if all columns but ``loaded_at`` are equal, NULL included.  The row landed last before a row
    decides, whether or not it is a repeat itself; of rows landed at the same time one counts as the first.  Equal rows
    further apart are separate sales.  One shuffle, on all the columns that must be equal.
    """
    equal = Window.partitionBy(*[c for c in rows.columns if c != "loaded_at"]).orderBy("loaded_at")
    gap = F.col("loaded_at") - F.lag("loaded_at").over(equal)
    return rows.withColumn("_gap", gap).where(F.col("_gap").isNull() | (F.col("_gap") > F.make_dt_interval(secs=F.lit(within_seconds)))).drop("_gap")


def removed_per_day(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Landed and removed rows per landing day, from the landing times alone."""
    day = F.to_date("loaded_at").alias("landed_on")
    both = rows.select(day, F.lit(1).alias("landed"), F.lit(0).alias("kept")).unionByName(kept.select(day, F.lit(0).alias("landed"), F.lit(1).alias("kept")))
    return both.groupBy("landed_on").agg(F.sum("landed").alias("landed"), (F.sum("landed") - F.sum("kept")).alias("removed"))
