"""Customer table for campaigns: what each shopper bought, through which channels, and how content they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.numeric import MONEY
from tallyspark.functions.text import norm_lower, norm_upper
from tallyspark.plans.retail import categories, clean_orders, scored_orders
from tallyspark.sources.tables import read

#: Views of a customer's purchases that are reduced side by side.
_GRAINS = ("order_id", "category", "channel")


def purchases(lines: DataFrame, product_categories: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per buying customer from order lines, product categories and one score per order.

    The lines are summed once per customer, order, category and channel. Orders, categories
    and channels are then three groupings of those few rows in one aggregation, so nothing is read
    or shuffled once per figure, and a customer with very many orders is summed where the rows are.
    """
    fine = (lines.where(F.col("customer_id").isNotNull()).join(product_categories, "product_id", "left")
            .groupBy("customer_id", "order_id", "category", norm_lower("channel").alias("channel"))
            .agg(F.sum("quantity").alias("units"), F.sum("total_amounts").cast(MONEY).alias("sales"),
                 F.sum(F.col("cost_per_unit") * F.col("quantity")).cast(MONEY).alias("cost"), F.min("bill_ts").alias("first"), F.max("bill_ts").alias("last"))
            .join(scores, "order_id", "left"))
    grains = fine.groupingSets([["customer_id", g] for g in _GRAINS], "customer_id", *_GRAINS).agg(
        *[F.grouping(g).alias(f"no_{g}") for g in _GRAINS], F.sum("units").alias("units"), F.sum("sales").alias("sales"), F.sum("cost").alias("cost"),
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("satisfaction_score").alias("score"))
    of = lambda grain, value: F.when(F.col(f"no_{grain}") == 0, value)
    favourite = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("units")).alias("less"), "category")))
    return grains.groupBy("customer_id").agg(
        F.count(of("order_id", F.lit(1))).alias("orders"), F.sum(of("order_id", F.col("units"))).alias("units"),
        F.sum(of("order_id", F.col("sales"))).cast(MONEY).alias("sales"), F.sum(of("order_id", F.col("sales") - F.col("cost"))).cast(MONEY).alias("profit"),
        F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"), F.count("channel").alias("channels"),
        favourite["category"].alias("top_category"), F.avg(of("order_id", F.col("score"))).alias("avg_score"))


def customer_profile(spark: SparkSession, base: str, lines: DataFrame | None = None) -> DataFrame:
    """Every shopper with their purchases among the cleaned orders; zeros and NULLs for those without any.

    ``lines`` are the cleaned order lines, if they are at hand.
    """
    lines = clean_orders(spark, base) if lines is None else lines
    bought = purchases(lines, categories(spark, base), scored_orders(spark, base))
    shoppers = read(spark, base, "shoppers", "custid", "gender", "customer_state")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    money = lambda c: F.coalesce(F.col(c), F.lit(0).cast(MONEY)).alias(c)
    return shoppers.join(bought, F.col("custid") == F.col("customer_id"), "left").select(
        "custid", norm_upper("gender").alias("gender"), "customer_state", count("orders"), count("units"), money("sales"), money("profit"),
        "first_purchase", "last_purchase", count("channels"), "top_category", "avg_score")
