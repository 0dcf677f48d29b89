"""Data profiling: NULL counts, duplicates, summary statistics and class-wise densities.

Each profile is one aggregation pass per table (every column's NULL count comes from the same
pass), and quantiles are exact but distributed (:mod:`tallyspark.operators.quantiles`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.numeric import equal_width_bin
from tallyspark.operators.quantiles import exact_quantiles
from tallyspark.plans.workforce import final_data
from tallyspark.sources.tables import ALL_TABLES, read


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_counts(spark: SparkSession, base: str, tables: Sequence[str] = ALL_TABLES) -> DataFrame:
    """One row per table and column: the table's row count and the column's NULL count."""
    parts = []
    for t in tables:
        df = read(spark, base, t)
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                          for i, c in enumerate(df.columns)])
        parts.append(agg.select(F.lit(t).alias("table_name"), F.col("_rows").alias("rows"), F.explode(pairs).alias("p"))
                     .select("table_name", "p.column_name", "rows", "p.nulls"))
    return _union(parts)


def duplicates(spark: SparkSession, base: str, tables: Sequence[str] = ALL_TABLES) -> DataFrame:
    """Per table: rows, distinct rows, and rows minus distinct first-column values (NULL is a value)."""
    parts = []
    for t in tables:
        df = read(spark, base, t)
        first = df.columns[0]
        rows = df.agg(F.count(F.lit(1))).scalar()
        distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
        keys = df.select(first).distinct().agg(F.count(F.lit(1))).scalar()
        parts.append(spark.range(1).select(
            F.lit(t).alias("table_name"), rows.alias("rows"), distinct_rows.alias("distinct_rows"),
            (rows - keys).alias("repeated_keys")))
    return _union(parts)


def describe_long(values: DataFrame) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per ``measure``.

    ``values`` has columns measure and value; NULL values are skipped.
    """
    v = values.where(F.col("value").isNotNull()).select("measure", F.col("value").cast("double").alias("value"))
    basic = v.groupBy("measure").agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
                                     F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                                     F.max("value").alias("max"))
    q = exact_quantiles(v, "value", [0.25, 0.5, 0.75], ["measure"], ["q25", "median", "q75"]).drop("n")
    return basic.join(q, "measure").select("measure", "count", "mean",
                                           F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                                           "min", "q25", "median", "q75", "max")


def card_describe(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of spend and repayment amounts, holder age and credit limit."""
    led = read(spark, base, "card_ledger", "kind", "amount")
    h = read(spark, base, "card_holders", "age", "credit_limit")
    values = (led.where(F.col("kind").isin("spend", "repayment")).select(F.col("kind").alias("measure"), F.col("amount").alias("value"))
              .unionByName(h.select(F.lit("age").alias("measure"), F.col("age").cast("double").alias("value")))
              .unionByName(h.select(F.lit("credit_limit").alias("measure"), F.col("credit_limit").cast("double").alias("value"))))
    return describe_long(values.select("measure", F.col("value").cast("double").alias("value")))


DENSITY_COLUMNS = ("age", "tenure", "salary", "no_of_projects")


def density_by_label(spark: SparkSession, base: str, columns: Sequence[str] = DENSITY_COLUMNS, bins: int = 10) -> DataFrame:
    """Normalised histograms (density = rows in bin / (rows of the class x bin width)) per leave class.

    Edges split [min, max] of each column over all rows into equal widths; bins are closed left,
    the last also closed right.  Columns whose min equals max are skipped.
    """
    rows = final_data(spark, base).select(*columns, "left")
    long = rows.select("left", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                                                   for c in columns])).alias("p")).select("left", "p.*")
    long = long.where(F.col("v").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).where(F.col("lo") < F.col("hi"))
    tagged = long.join(F.broadcast(rng), "column_name").withColumn("bin", equal_width_bin(F.col("v"), F.col("lo"), F.col("hi"), bins))
    counts = tagged.groupBy("column_name", "left", "bin").agg(F.count(F.lit(1)).alias("n"))
    class_rows = rows.groupBy("left").agg(F.count(F.lit(1)).alias("class_rows"))
    classes = class_rows.agg(F.collect_list(F.struct("left", "class_rows"))).scalar()
    grid = (rng.select("*", F.explode(classes).alias("_c"))
               .select("column_name", "lo", "hi", "_c.*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    width = (F.col("hi") - F.col("lo")) / float(bins)
    out = grid.join(counts, ["column_name", "left", "bin"], "left").fillna(0, ["n"])
    return out.select("column_name", "left", F.col("bin").cast("int"),
                      (F.col("lo") + (F.col("bin") - 1) * width).alias("lo"),
                      (F.col("lo") + F.col("bin") * width).alias("hi"),
                      (F.col("n") / (F.col("class_rows") * width)).alias("density"))


def table_info(spark: SparkSession, base: str, tables: Sequence[str] = ALL_TABLES) -> DataFrame:
    """One row per column: its place in the table, its type and how many rows have a value."""
    parts = []
    for t in tables:
        df = read(spark, base, t)
        filled = df.agg(*[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        facts = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                                   F.lit(f.dataType.simpleString().replace("timestamp_ntz", "timestamp")).alias("data_type"),
                                   F.col(f"_n{i}").alias("non_null")) for i, f in enumerate(df.schema)])
        parts.append(filled.select(F.lit(t).alias("table_name"), F.explode(facts).alias("f")).select("table_name", "f.*"))
    return _union(parts)
