"""Monthly sales forecasts per store and per product category, tested on the latest past months.

Sales are summed once per store, product and month; all later steps handle one array of months per series.
Three simple forecasts compete: the mean of the last year, the same month of the year before, and the mean of both.  For each
level the one with the least error in the six months before the forecast is used, so no forecast sees its own months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.calendar import month_index, month_start
from tallyspark.plans.retail import categories
from tallyspark.sources.tables import read

TEST_MONTHS = 6
MONTHS_AHEAD = 12


def monthly_series(spark: SparkSession, base: str) -> DataFrame:
    """Sales of each store and each category as an array from the first month of all sales to the last, 0 where none."""
    lines = read(spark, base, "order_lines", "delivered_store_id", "product_id", "bill_ts", "mrp", "discount")
    sold = (lines.groupBy("delivered_store_id", "product_id", month_index(F.col("bill_ts")).alias("month"))
            .agg(F.sum(F.col("mrp") - F.col("discount")).cast("decimal(38,2)").alias("sales")))
    stores = sold.select(F.lit("store").alias("level"), F.col("delivered_store_id").alias("name"), "month", "sales")
    kinds = sold.join(categories(spark, base), "product_id").select(F.lit("category").alias("level"), F.col("category").alias("name"), "month", "sales")
    per_month = stores.unionByName(kinds).groupBy("level", "name", "month").agg(F.sum("sales").cast("decimal(38,2)").alias("sales"))
    span = read(spark, base, "order_lines", "bill_ts").agg(month_index(F.min("bill_ts")).alias("first"), month_index(F.max("bill_ts")).alias("last"))
    series = per_month.groupBy("level", "name").agg(F.map_from_entries(F.collect_list(F.struct("month", "sales"))).alias("by_month"))
    sales = F.transform(F.sequence("first", "last"), lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0).cast("decimal(38,2)")))
    return series.crossJoin(F.broadcast(span)).select("level", "name", "first", sales.alias("sales"))


def _mean(values: Column) -> Column:
    """Mean of an array of amounts, 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v.cast("double")) / F.greatest(F.size(values), F.lit(1))


def forecasts(series: DataFrame) -> DataFrame:
    """The last six months forecast from those before them (kind ``test``) and the next twelve from all months (``forecast``)."""
    months = F.size("sales")
    at = F.col("at")
    # Months are forecast in blocks, each from the months before it. The first block only serves to choose a forecast for the second.
    rows = series.withColumn("at", F.explode(F.sequence(F.greatest(months - 2 * TEST_MONTHS, F.lit(0)), months + MONTHS_AHEAD - 1)))
    rows = rows.withColumn("block", F.when(at >= months, 2).when(at >= months - TEST_MONTHS, 1).otherwise(0))
    known = F.greatest(months - TEST_MONTHS * (2 - F.col("block")), F.lit(0))
    from_month = F.greatest(known - 12, F.lit(0))
    year_mean = _mean(F.slice("sales", from_month + 1, known - from_month))
    year_ago = F.when(at >= 12, F.get("sales", at - 12).cast("double")).otherwise(0.0)
    rows = rows.select("level", "name", month_start(F.col("first") + at).alias("month"), "block", F.get("sales", at).alias("actual"),
                       F.array(year_mean, (year_mean + year_ago) / 2, year_ago).alias("candidates"))

    error = lambda i: F.sum(F.abs(F.col("candidates")[i] - F.col("actual").cast("double")))
    best = (rows.where("block < 2").groupBy("level", (F.col("block") + 1).alias("block"))
            .agg(F.array_min(F.array(*[F.struct(error(i).alias("error"), F.lit(i).alias("choice")) for i in range(3)]))["choice"].alias("choice")))
    return rows.where("block > 0").join(best, ["level", "block"], "left").select(
        "level", "name", "month", F.when(F.col("block") == 1, "test").otherwise("forecast").alias("kind"),
        F.get("candidates", F.coalesce("choice", F.lit(0))).alias("forecast"), "actual")


def errors_in_test(table: DataFrame) -> DataFrame:
    """Per level, the absolute errors of the test months, and as a share of their sales."""
    tested = table.where("kind = 'test'").groupBy("level").agg(F.sum(F.abs(F.col("forecast") - F.col("actual").cast("double"))).alias("error"), F.sum("actual").cast("double").alias("sales"))
    return tested.select("level", "error", F.when(F.col("sales") > 0, F.col("error") / F.col("sales")).alias("share_of_sales"))
