"""Retail chain: cleaning, the star-joined base table and the sales reports.

The till exports one row per unit sold (``order_lines``); its ``quantity`` is a running count and
``total_amount`` is derived from it, so every report treats each row as one unit and recomputes
money from ``mrp``, ``discount`` and ``cost_per_unit``:

* sales  = mrp - discount
* cost   = cost_per_unit
* profit = sales - cost

Unless a report says otherwise it runs on the uncleaned rows.  Dimension tables that are fixed
in size (``product_info``, ``store_info``) are broadcast where Spark measures them as small; tables that grow
with the business (``shoppers``, ``order_payments``, ``order_reviews``) are pre-aggregated to one
row per key before they meet the line table.  Money stays decimal end to end, so sums are exact
and independent of partitioning.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tallyspark.functions.calendar import month_index, week_of_year_sunday
from tallyspark.functions.numeric import MONEY, money_sum, pct
from tallyspark.functions.text import norm_lower, norm_upper
from tallyspark.operators.pick import first_overall, first_per_key
from tallyspark.operators.rank import ntile, ntile_counted, small_rank, top_k
from tallyspark.session import staging_path
from tallyspark.sources.published import publish
from tallyspark.sources.tables import read

LINE_KEYS = ["order_id", "product_id", "customer_id", "channel", "delivered_store_id", "bill_ts",
             "cost_per_unit", "mrp", "discount"]

# Category text that stands for an unknown category, and what reports print instead.
UNKNOWN_CATEGORY = "#N/A"
UNKNOWN_CATEGORY_LABEL = "Not Available"


# ---------------------------------------------------------------------------------------------
# Shared inputs
# ---------------------------------------------------------------------------------------------

def units(spark: SparkSession, base: str) -> DataFrame:
    """Order-line rows, one per unit, with sales, cost and profit recomputed."""
    ol = read(spark, base, "order_lines")
    return (ol.withColumn("sales", F.col("mrp") - F.col("discount"))
              .withColumn("cost", F.col("cost_per_unit"))
              .withColumn("profit", F.col("mrp") - F.col("discount") - F.col("cost_per_unit")))


def group_lines(rows: DataFrame) -> DataFrame:
    """Collapse unit rows into lines: one row per distinct nine-column key (NULL equals NULL)."""
    return (rows.groupBy(*LINE_KEYS).agg(F.count(F.lit(1)).alias("quantity"))
                .withColumn("total_amounts",
                            ((F.col("mrp") - F.col("discount")) * F.col("quantity")).cast("decimal(30,15)")))


def categories(spark: SparkSession, base: str) -> DataFrame:
    """product_id -> category with the unknown marker spelled out."""
    pi = read(spark, base, "product_info", "product_id", "category")
    pi = pi.withColumn("category", F.when(F.col("category") == UNKNOWN_CATEGORY, F.lit(UNKNOWN_CATEGORY_LABEL))
                       .otherwise(F.col("category")))
    return pi


def stores(spark: SparkSession, base: str) -> DataFrame:
    """One store_info row per store_id: the smallest (seller_city, seller_state, region)."""
    si = read(spark, base, "store_info", "store_id", "seller_city", "seller_state", "region")
    picked = first_per_key(si, ["store_id"], [F.col("seller_city"), F.col("seller_state"), F.col("region")],
                           ["seller_city", "seller_state", "region"])
    return picked


def reviews_one_per_order(spark: SparkSession, base: str) -> DataFrame:
    """One review per order: earliest review_ts, then lowest score with NULL scores last."""
    rv = read(spark, base, "order_reviews", "order_id", "satisfaction_score", "review_ts")
    return first_per_key(rv, ["order_id"],
                         [F.col("review_ts"), F.col("satisfaction_score").isNull(), F.col("satisfaction_score")],
                         ["satisfaction_score"])


def scored_orders(spark: SparkSession, base: str) -> DataFrame:
    """Reviewed orders whose chosen review has a score."""
    return reviews_one_per_order(spark, base).where(F.col("satisfaction_score").isNotNull())


def payments_by_type(spark: SparkSession, base: str) -> DataFrame:
    """payment_value summed per order and payment type."""
    op = read(spark, base, "order_payments", "order_id", "payment_type", "payment_value")
    return op.groupBy("order_id", "payment_type").agg(money_sum("payment_value").alias("payment_value"))


def payments_by_order(spark: SparkSession, base: str) -> DataFrame:
    """payment_value summed per order."""
    op = read(spark, base, "order_payments", "order_id", "payment_value")
    return op.groupBy("order_id").agg(money_sum("payment_value").alias("paid"))


def _one_row(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregates side by side as scalar subqueries (each input has exactly one row).

    Subqueries over the same aggregate are merged by the optimizer, so each input runs once.
    """
    return frames[0].sparkSession.range(1).select(*[f.select(c).scalar().alias(c) for f in frames for c in f.columns])


def _distinct_count(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Exact count of distinct non-NULL values, as a one-row frame (map-side de-duplication)."""
    return df.select(expr.alias("_k")).where(F.col("_k").isNotNull()).distinct().agg(F.count(F.lit(1)).alias(name))


# ---------------------------------------------------------------------------------------------
# Cleaning and staging
# ---------------------------------------------------------------------------------------------

def order_conflicts_from_rows(rows: DataFrame) -> DataFrame:
    """Per order: which consistency rules it breaks, and its number of unit rows.

    Every aggregate is a hash aggregate
    with map-side combining: distinct counts for the text columns (store, customer), and
    ``min <> max`` for the fixed-width ones (bill time and the three prices), which needs no
    distinct expansion.  Both halves come out partitioned by ``order_id``, so joining them adds
    no shuffle.
    """
    per_order = rows.groupBy("order_id").agg(
        (F.countDistinct("delivered_store_id") > 1).alias("store"),
        (F.countDistinct("customer_id") > 1).alias("customer"),
        (F.min("bill_ts") != F.max("bill_ts")).alias("bill_ts"),
        F.count(F.lit(1)).alias("rows"))
    price = (rows.groupBy("order_id", "product_id").agg(
        ((F.min("cost_per_unit") != F.max("cost_per_unit")) | (F.min("mrp") != F.max("mrp"))
         | (F.min("discount") != F.max("discount"))).alias("price"))
        .groupBy("order_id").agg(F.bool_or("price").alias("price")))
    return per_order.join(price, "order_id")


def _conflict_rows(flags: DataFrame) -> DataFrame:
    reasons = F.array(*[F.when(F.col(r), F.lit(r)) for r in ("store", "customer", "bill_ts", "price")])
    return (flags.select("order_id", "rows", F.explode(F.array_compact(reasons)).alias("reason"))
                 .select("order_id", "reason", F.col("rows").cast("bigint").alias("rows")))


def checked_lines(spark: SparkSession, base: str) -> DataFrame:
    """Grouped lines with what is wrong with their order: a flag per consistency rule, and ``payment_mismatch`` if none is broken.

    ``first`` marks one line of each order.  The lines are dealt by order once; all rules, the sort and the
    join with payments then work inside those partitions.
    """
    lines = group_lines(read(spark, base, "order_lines", *LINE_KEYS)).repartition("order_id")
    order, product = Window.partitionBy("order_id"), Window.partitionBy("order_id", "product_id")

    def several(window, *columns: str) -> Column:
        return functools.reduce(Column.__or__, [F.coalesce(F.min(c).over(window) != F.max(c).over(window), F.lit(False)) for c in columns])

    flagged = (lines.withColumn("price", several(product, "cost_per_unit", "mrp", "discount"))
               .withColumns({"store": several(order, "delivered_store_id"), "customer": several(order, "customer_id"),
                             "bill_ts_differs": several(order, "bill_ts"), "price": F.max("price").over(order),
                             "line_total": F.sum((F.col("mrp") - F.col("discount")) * F.col("quantity")).over(order),
                             "first": F.row_number().over(order.orderBy("product_id")) == 1}))
    paid = F.coalesce(F.col("paid"), F.lit(0).cast(MONEY))
    broken = F.col("store") | F.col("customer") | F.col("bill_ts_differs") | F.col("price")
    return (flagged.join(payments_by_order(spark, base), "order_id", "left")
            .withColumn("payment_mismatch", ~broken & ~F.coalesce(F.round("line_total", 0) == F.round(paid, 0), F.lit(False)))
            .select(*LINE_KEYS, "quantity", "total_amounts", "first", "store", "customer", "bill_ts_differs", "price", "payment_mismatch"))


def clean_orders_frames(spark: SparkSession, base: str, checked: DataFrame | None = None) -> dict[str, DataFrame]:
    """All frames of the retail cleaning job (lazy): cleaned lines, payments, drop counts."""
    checked = checked_lines(spark, base) if checked is None else checked
    reasons = {"store": "store", "customer": "customer", "bill_ts": "bill_ts_differs", "price": "price", "payment_mismatch": "payment_mismatch"}
    wrong = functools.reduce(Column.__or__, [F.col(c) for c in reasons.values()])
    found = F.array_compact(F.array(*[F.when(F.col(c), F.lit(reason)) for reason, c in reasons.items()]))
    counts = checked.where(F.col("first") & wrong).select(F.explode(found).alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("orders"))
    # A run without mismatches says so.
    listed = spark.createDataFrame([("payment_mismatch", 0)], "reason string, orders long")
    dropped = counts.unionByName(listed).groupBy("reason").agg(F.sum("orders").alias("orders"))
    return {"lines": checked.where(~wrong).select(*LINE_KEYS, "quantity", "total_amounts"), "payments": payments_by_type(spark, base), "dropped": dropped}


def clean_orders(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned order lines: consistent orders only, unit rows collapsed, payments reconciled.

    An order is dropped when it names more than one store, customer (NULLs ignored) or bill
    time, when one product in it carries more than one cost, MRP or discount, or when its line
    total and its payments, each rounded to a whole unit, differ (no payment counts as 0).
    """
    return clean_orders_frames(spark, base)["lines"]


def run_clean_orders(spark: SparkSession, base: str, out_dir: str) -> None:
    """Run the cleaning job and publish its three tables in ``out_dir``, replacing those of an earlier run.

    ``lines`` -- the cleaned line table; ``payments_by_type`` -- payment_value summed per order
    and payment type; ``dropped`` -- orders dropped per rule.  The lines are checked once and staged.
    """
    path = staging_path(spark, "checked-lines")
    checked_lines(spark, base).write.parquet(path)
    frames = clean_orders_frames(spark, base, spark.read.parquet(path))
    publish(spark, out_dir, {"lines": frames["lines"], "payments_by_type": frames["payments"], "dropped": frames["dropped"].coalesce(1)})


def joined_lines(spark: SparkSession, base: str) -> DataFrame:
    """Star join: grouped lines x shoppers x products x stores x per-type payments x one review.

    One row per line and payment type of its order; lines without a partner in any table drop
    out.  Payments and reviews are both keyed by order, so they are joined to each other first
    and meet the line table in a single shuffle on ``order_id``.
    """
    lines = group_lines(read(spark, base, "order_lines", *LINE_KEYS))
    shoppers = read(spark, base, "shoppers", "custid", "customer_city", "customer_state", "gender")
    per_order = payments_by_type(spark, base).join(reviews_one_per_order(spark, base), "order_id")
    out = (lines.join(categories(spark, base), "product_id")
                .join(stores(spark, base).withColumnRenamed("store_id", "delivered_store_id"), "delivered_store_id")
                .join(per_order, "order_id")
                .join(shoppers, F.col("customer_id") == F.col("custid"))
                .drop("custid"))
    return out.select(*LINE_KEYS, "quantity", "total_amounts", "customer_city", "customer_state", "gender",
                      "category", "seller_city", "seller_state", "region", "payment_type",
                      F.col("payment_value").cast(MONEY).alias("payment_value"), "satisfaction_score")


def run_joined_lines(spark: SparkSession, base: str, out_path: str) -> DataFrame:
    """Write the joined base table as Parquet (overwrite) and return it read back."""
    joined_lines(spark, base).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------------------------------------
# Checks
# ---------------------------------------------------------------------------------------------

def order_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """One row per order and broken consistency rule, with the order's row count."""
    return _conflict_rows(order_conflicts_from_rows(read(spark, base, "order_lines", *LINE_KEYS)))


def payment_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose unit-row total and payments differ after rounding each to a whole unit."""
    totals = units(spark, base).groupBy("order_id").agg(money_sum("sales").alias("line_total"))
    paid = F.coalesce(F.col("paid"), F.lit(0).cast(MONEY))
    return (totals.join(payments_by_order(spark, base), "order_id", "left")
                  .withColumn("paid", paid)
                  .where(F.round("line_total", 0) != F.round("paid", 0))
                  .select("order_id", "line_total", "paid", (F.col("paid") - F.col("line_total")).cast(MONEY).alias("diff")))


def key_checks(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders in lines and in payments, and orders found on one side only."""
    lo = read(spark, base, "order_lines", "order_id").distinct().withColumn("_l", F.lit(1))
    po = read(spark, base, "order_payments", "order_id").distinct().withColumn("_p", F.lit(1))
    both = lo.join(po, "order_id", "full_outer")
    agg = both.agg(F.count("_l").alias("line_orders"), F.count("_p").alias("payment_orders"),
                   F.count_if(F.col("_l").isNull()).alias("payments_only"),
                   F.count_if(F.col("_p").isNull()).alias("lines_only"))
    return agg.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value"))
                                          for m in ("line_orders", "payment_orders", "payments_only", "lines_only")]))
                      .alias("r")).select("r.*")


# ---------------------------------------------------------------------------------------------
# Headline figures and simple breakdowns
# ---------------------------------------------------------------------------------------------

def kpi_totals(spark: SparkSession, base: str) -> DataFrame:
    """One row of headline figures.  Each distinct count is its own single-column aggregation,
    so each reads one column and shuffles only de-duplicated keys."""
    u = units(spark, base)
    sums = u.agg(money_sum("sales").alias("sales"), money_sum("discount").alias("discount"),
                 money_sum("cost").alias("cost"), money_sum("profit").alias("profit"),
                 F.count(F.lit(1)).alias("units"))
    sold = u.select("product_id").distinct()
    cats = categories(spark, base).join(sold, "product_id", "left_semi")
    pays = read(spark, base, "order_payments", "payment_type")
    return _one_row(sums,
                    _distinct_count(u, F.col("order_id"), "orders"),
                    _distinct_count(u, F.col("customer_id"), "customers"),
                    _distinct_count(u, F.col("product_id"), "products"),
                    _distinct_count(cats, F.col("category"), "categories"),
                    _distinct_count(u, F.col("delivered_store_id"), "stores"),
                    _distinct_count(u, norm_lower("channel"), "channels"),
                    _distinct_count(pays, F.col("payment_type"), "payment_types"))


def orders_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders per shopper city (trimmed, lower case)."""
    pairs = read(spark, base, "order_lines", "customer_id", "order_id").where(F.col("customer_id").isNotNull()).distinct()
    sh = read(spark, base, "shoppers", "custid", "customer_city")
    return (pairs.join(sh, F.col("customer_id") == F.col("custid"))
                 .groupBy(norm_lower("customer_city").alias("customer_city"))
                 .agg(F.countDistinct("order_id").alias("orders")))


def orders_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders and sales per channel (trimmed, lower case; NULL is its own group)."""
    return (units(spark, base).groupBy(norm_lower("channel").alias("channel"))
            .agg(F.countDistinct("order_id").alias("orders"), money_sum("sales").alias("sales")))


def orders_by_payment_type(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders and amount paid per payment type."""
    op = read(spark, base, "order_payments", "order_id", "payment_type", "payment_value")
    return op.groupBy("payment_type").agg(F.countDistinct("order_id").alias("orders"), money_sum("payment_value").alias("paid"))


def sales_by_gender(spark: SparkSession, base: str) -> DataFrame:
    """Orders and sales per shopper gender; lines are summed per (customer, order) before the join."""
    per = (units(spark, base).where(F.col("customer_id").isNotNull())
           .groupBy("customer_id", "order_id").agg(F.sum("sales").alias("sales")))
    sh = read(spark, base, "shoppers", "custid", "gender")
    return (per.join(sh, F.col("customer_id") == F.col("custid"))
               .groupBy(norm_upper("gender").alias("gender"))
               .agg(F.countDistinct("order_id").alias("orders"), money_sum("sales").alias("sales")))


def geo_counts(spark: SparkSession, base: str) -> DataFrame:
    """Customers per shopper state and stores per seller state (trimmed, lower case)."""
    sh = read(spark, base, "shoppers", "custid", "customer_state")
    st = read(spark, base, "store_info", "store_id", "seller_state")
    c = sh.groupBy(norm_lower("customer_state").alias("state")).agg(F.countDistinct("custid").alias("count")) \
        .select(F.lit("customers").alias("kind"), "state", "count")
    s = st.groupBy(norm_lower("seller_state").alias("state")).agg(F.countDistinct("store_id").alias("count")) \
        .select(F.lit("stores").alias("kind"), "state", "count")
    return c.unionByName(s)


def exact_mean(col: str) -> Column:
    """The mean of a decimal column as a double, from its exact sum."""
    return F.sum(col).cast("double") / F.count(col)


def customer_averages(spark: SparkSession, base: str) -> DataFrame:
    """Per-order and per-customer averages, exact (a decimal mean would be rounded, so exact sums are divided as doubles)."""
    u = units(spark, base)
    per_order = u.groupBy("order_id").agg(F.sum("sales").alias("s"), F.sum("discount").alias("d"))
    per_cust = (u.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.sum("sales").alias("s"), F.sum("discount").alias("d"), F.sum("profit").alias("p"),
                      F.count(F.lit(1)).alias("n")))
    o = per_order.agg(exact_mean("s").alias("avg_order_value"),
                      exact_mean("d").alias("avg_discount_per_order"),
                      F.count(F.lit(1)).alias("_orders"))
    c = per_cust.agg(exact_mean("s").alias("avg_sales_per_customer"),
                     exact_mean("d").alias("avg_discount_per_customer"),
                     exact_mean("p").alias("avg_profit_per_customer"),
                     F.avg("n").cast("double").alias("avg_rows_per_customer"))
    r = u.agg(F.count(F.lit(1)).alias("_rows"))
    out = _one_row(o, c, r)
    return out.select("avg_order_value", "avg_discount_per_order", "avg_sales_per_customer",
                      "avg_discount_per_customer", "avg_profit_per_customer", "avg_rows_per_customer",
                      (F.col("_rows") / F.col("_orders")).cast("double").alias("avg_units_per_order"))


def one_time_vs_repeat(spark: SparkSession, base: str) -> DataFrame:
    """One-time (one distinct order) versus repeat customers, with share of all customers."""
    per = (read(spark, base, "order_lines", "customer_id", "order_id").where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.countDistinct("order_id").alias("n")))
    typed = per.groupBy(F.when(F.col("n") == 1, "One-time").otherwise("Repeat").alias("customer_type")) \
        .agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    share = F.round(F.col("customers").cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)"), 3)
    return typed.withColumn("share_pct", share.cast("decimal(6,3)"))


def margin_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Rows with the largest and smallest unit margin, and products sold at zero margin."""
    m = read(spark, base, "order_lines", "order_id", "product_id", "mrp", "discount", "cost_per_unit") \
        .withColumn("margin", (F.col("mrp") - F.col("discount") - F.col("cost_per_unit")).cast("decimal(14,2)"))
    top = first_overall(m, [-F.col("margin"), F.col("order_id"), F.col("product_id")], ["product_id", "order_id", "margin"])
    bottom = first_overall(m, [F.col("margin"), F.col("order_id"), F.col("product_id")], ["product_id", "order_id", "margin"])
    zero = (m.where(F.col("margin") == 0).select("product_id").distinct()
             .select(F.lit("zero").alias("kind"), "product_id", F.lit(None).cast("string").alias("order_id"),
                     F.lit(0).cast("decimal(14,2)").alias("margin")))
    return (top.select(F.lit("top").alias("kind"), "product_id", "order_id", "margin")
               .unionByName(bottom.select(F.lit("bottom").alias("kind"), "product_id", "order_id", "margin"))
               .unionByName(zero))


def top10_expensive(spark: SparkSession, base: str) -> DataFrame:
    """The ten products with the highest MRP, with their sales and share of all sales."""
    u = units(spark, base)
    per = u.groupBy("product_id").agg(F.max("mrp").alias("max_mrp"), money_sum("sales").alias("sales"))
    top = per.orderBy(F.col("max_mrp").desc(), F.col("product_id")).limit(10)
    total = u.agg(F.sum("sales")).scalar()
    return top.select("product_id", "max_mrp", "sales", pct(F.col("sales"), total).alias("share_pct"))


def store_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Ten stores with the most sales and ten with the least."""
    per = units(spark, base).groupBy("delivered_store_id").agg(money_sum("sales").alias("sales"))
    top = top_k(per, 10, [F.col("sales").desc(), F.col("delivered_store_id")]).withColumn("rank_side", F.lit("top"))
    bottom = top_k(per, 10, [F.col("sales").asc(), F.col("delivered_store_id")]).withColumn("rank_side", F.lit("bottom"))
    return top.unionByName(bottom).select("rank_side", "rank", "delivered_store_id", "sales")


# ---------------------------------------------------------------------------------------------
# Customer segmentation
# ---------------------------------------------------------------------------------------------

def rfm_segments(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """Recency/frequency/monetary quartiles, their sum and a four-level category.

    ``as_of`` defaults to the date of the latest bill.  The quartiles are distributed NTILEs
    (ties broken by customer_id); days and order counts take few values, so those tiles come from counts, not from sorting. tile 1 is the most recent / most frequent / highest spend.
    The category labels follow the defined thresholds, under which a high score (a poor customer
    on every axis, since tile 1 is best) is labelled Premium.
    """
    u = units(spark, base)
    per = (u.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.max("bill_ts").alias("_last"), F.countDistinct("order_id").alias("frequency"),
                 money_sum("sales").alias("monetary")))
    ref = u.agg(F.to_date(F.max("bill_ts"))).scalar() if as_of is None else F.to_date(F.lit(as_of))
    per = per.withColumn("recency", F.datediff(ref, F.to_date("_last")).cast("int")) \
        .select("customer_id", "recency", "frequency", "monetary")
    per = ntile(per, [F.col("monetary").desc(), F.col("customer_id")], 4, "m_tile")
    per = ntile_counted(per, "recency", "customer_id", 4, "r_tile")
    per = ntile_counted(per, "frequency", "customer_id", 4, "f_tile", descending=True)
    score = F.col("r_tile") + F.col("f_tile") + F.col("m_tile")
    category = (F.when(score > 10, "Premium").when(score > 8, "Gold").when(score > 4, "Silver").otherwise("Bronze"))
    return per.select("customer_id", "recency", "frequency", "monetary", "r_tile", "f_tile", "m_tile",
                      score.cast("int").alias("score"), category.alias("category"))


def revenue_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Customers in four equal-count groups by total sales; tile 1 = largest spenders."""
    per = (units(spark, base).where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(money_sum("sales").alias("sales")))
    return ntile(per, [F.col("sales").desc(), F.col("customer_id")], 4, "tile")


def new_vs_existing_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Per month: first-time customers and the sales of new versus existing customers.

    Rows are first summed per (customer, month); the first-month flag is a window over that small
    per-customer history, never over raw rows.
    """
    u = units(spark, base).where(F.col("customer_id").isNotNull())
    cm = u.groupBy("customer_id", F.year("bill_ts").alias("year"), F.month("bill_ts").alias("month")) \
        .agg(F.sum("sales").alias("sales"))
    first = F.min(F.col("year") * 12 + F.col("month")).over(Window.partitionBy("customer_id"))
    cm = cm.withColumn("_new", (F.col("year") * 12 + F.col("month")) == first)
    zero = F.lit(0).cast(MONEY)
    return cm.groupBy("year", "month").agg(
        F.count_if("_new").alias("new_customers"),
        F.coalesce(money_sum(F.when(F.col("_new"), F.col("sales"))), zero).alias("new_sales"),
        F.coalesce(money_sum(F.when(~F.col("_new"), F.col("sales"))), zero).alias("existing_sales"))


def all_channel_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose rows use every channel that occurs anywhere (relational division)."""
    u = units(spark, base).withColumn("_ch", norm_lower("channel"))
    channels = _distinct_count(u, F.col("_ch"), "_all")
    per = (u.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.countDistinct("_ch").alias("_n"), money_sum("sales").alias("sales")))
    return per.where(F.col("_n") == channels.scalar()).select("customer_id", "sales")


def discount_seekers(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose every unit had a discount versus the rest."""
    u = units(spark, base).where(F.col("customer_id").isNotNull())
    co = u.groupBy("customer_id", "order_id").agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("rows"), F.bool_and(F.col("discount") > 0).alias("_all"))
    cust = co.groupBy("customer_id").agg(F.bool_and("_all").alias("_seeker"))
    tagged = co.join(cust, "customer_id").withColumn(
        "category", F.when(F.col("_seeker"), "Discount Seeker").otherwise("Non-Discount Seeker"))
    return tagged.groupBy("category").agg(
        F.countDistinct("customer_id").alias("customers"), money_sum("sales").alias("sales"),
        F.countDistinct("order_id").alias("orders"),
        (F.sum("sales").cast("double") / F.sum("rows")).alias("avg_row_value"))


def single_vs_multi_category(spark: SparkSession, base: str) -> DataFrame:
    """Customers buying from one product category versus several."""
    u = units(spark, base).where(F.col("customer_id").isNotNull()).join(categories(spark, base), "product_id")
    coc = u.groupBy("customer_id", "order_id", "category").agg(F.sum("sales").alias("sales"))
    ncat = coc.select("customer_id", "category").distinct().groupBy("customer_id") \
        .agg(F.count(F.lit(1)).alias("_ncat"))
    tagged = coc.join(ncat, "customer_id").withColumn(
        "customer_type", F.when(F.col("_ncat") == 1, "single_cat_cust").otherwise("multiple_cat_cust"))
    return tagged.groupBy("customer_type").agg(
        F.countDistinct("customer_id").alias("customers"), F.countDistinct("order_id").alias("orders"),
        money_sum("sales").alias("sales"))


# ---------------------------------------------------------------------------------------------
# Baskets and categories
# ---------------------------------------------------------------------------------------------

def pairs_among(order_products: DataFrame, bucket_products: int = 1000) -> DataFrame:
    """Orders per product pair (a < b) among distinct (order_id, product_id) rows.

    An order with n products is split into ceil(n / ``bucket_products``) buckets by a hash of
    the first product of the pair, and its rows on the other side are repeated once per bucket;
    the join runs on (order, bucket).  A large order's pairs are thus formed by many tasks, each
    holding at most ``bucket_products`` first products, instead of all in the one task that owns
    the order.  Orders no larger than a bucket are not repeated at all.
    """
    sizes = order_products.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    op = order_products.join(sizes, "order_id")
    buckets = F.greatest(F.lit(1), F.ceil(F.col("_n") / float(bucket_products))).cast("int")
    a = op.select("order_id", F.col("product_id").alias("product_a"),
                  F.pmod(F.xxhash64("product_id"), buckets).cast("int").alias("_s"))
    b = op.select("order_id", F.col("product_id").alias("product_b"),
                  F.explode(F.sequence(F.lit(0), buckets - 1)).alias("_s"))
    return (a.join(b, ["order_id", "_s"]).where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))


def top_pairs(spark: SparkSession, base: str, k: int = 10, probe_products: int = 50) -> DataFrame:
    """The ``k`` product pairs bought together in the most orders (ties by the pair).

    A pair can occur in at most min(c(a), c(b)) orders, where c(p) counts the orders holding p.
    A probe first counts the pairs among the ``probe_products`` most frequent products; the k-th
    best count found there, t, is a real pair count, so the answer's k-th count is at least t.
    Every pair occurring in >= t orders has both products with c >= t, so the final pass pairs
    only those products and keeps pairs with >= t orders -- exact, without forming the pairs of
    rare products.  If the probe finds fewer than ``k`` pairs, t = 1 (all products).
    """
    op = read(spark, base, "order_lines", "order_id", "product_id").distinct()
    freq = op.groupBy("product_id").agg(F.count(F.lit(1)).alias("c"))
    probe_set = F.broadcast(freq.orderBy(F.col("c").desc(), F.col("product_id")).limit(max(probe_products, 2 * k))
                            .select("product_id"))
    probe = pairs_among(op.join(probe_set, "product_id", "left_semi"))
    best = probe.orderBy(F.col("orders").desc(), "product_a", "product_b").limit(k).collect()
    t = int(best[-1]["orders"]) if len(best) >= k else 1
    sub = op.join(freq.where(F.col("c") >= t).select("product_id"), "product_id", "left_semi")
    pairs = pairs_among(sub).where(F.col("orders") >= t)
    return pairs.orderBy(F.col("orders").desc(), "product_a", "product_b").limit(k)


def category_share(spark: SparkSession, base: str) -> DataFrame:
    """Sales, profit and share of sales per category, ranked (Pareto order)."""
    j = units(spark, base).join(categories(spark, base), "product_id")
    per = j.groupBy("category").agg(money_sum("sales").alias("sales"), money_sum("profit").alias("profit"))
    total = F.sum("sales").over(Window.partitionBy())
    per = per.withColumn("share_pct", pct(F.col("sales"), total))
    return small_rank(per, [F.col("sales").desc(), F.col("category")])


def category_penetration(spark: SparkSession, base: str) -> DataFrame:
    """Per month and category: percent of the month's orders containing the category."""
    j = read(spark, base, "order_lines", "order_id", "product_id", "bill_ts").join(categories(spark, base), "product_id")
    omc = j.select(F.year("bill_ts").alias("year"), F.month("bill_ts").alias("month"), "order_id", "category").distinct()
    per = omc.groupBy("year", "month", "category").agg(F.count(F.lit(1)).alias("orders"))
    month_orders = omc.select("year", "month", "order_id").distinct().groupBy("year", "month") \
        .agg(F.count(F.lit(1)).alias("_m"))
    return per.join(month_orders, ["year", "month"]).select(
        "year", "month", "category", "orders", pct(F.col("orders"), F.col("_m")).alias("pct"))


def first_purchase_category(spark: SparkSession, base: str) -> DataFrame:
    """How often each category appears in customers' first orders (earliest bill, then order id)."""
    ol = read(spark, base, "order_lines", "customer_id", "order_id", "product_id", "bill_ts")
    co = (ol.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id")
            .agg(F.min("bill_ts").alias("bill_ts")))
    first = first_per_key(co, ["customer_id"], [F.col("bill_ts"), F.col("order_id")], ["order_id"]).select("order_id").distinct()
    oc = ol.join(categories(spark, base), "product_id").select("order_id", "category").distinct()
    per = oc.join(first, "order_id", "left_semi").groupBy("category").agg(F.count(F.lit(1)).alias("first_orders"))
    return small_rank(per, [F.col("first_orders").desc(), F.col("category")])


def cohort_first_return(spark: SparkSession, base: str) -> DataFrame:
    """Monthly acquisition cohorts and the month (1-12) of each customer's first return.

    A customer returns if it has more than one distinct order; its return month is the smallest
    month offset >= 1 among its rows.  Work happens on one row per (customer, month).
    """
    ol = read(spark, base, "order_lines", "customer_id", "order_id", "bill_ts").where(F.col("customer_id").isNotNull())
    cm = ol.groupBy("customer_id", month_index(F.col("bill_ts")).alias("m")).agg(F.lit(1).alias("_x"))
    orders = ol.groupBy("customer_id").agg(F.countDistinct("order_id").alias("_orders"))
    cohort = F.min("m").over(Window.partitionBy("customer_id"))
    cm = cm.withColumn("cohort", cohort)
    per = cm.groupBy("customer_id").agg(F.first("cohort").alias("cohort"),
                                        F.min(F.when(F.col("m") > F.col("cohort"), F.col("m") - F.col("cohort"))).alias("ret"))
    per = per.join(orders, "customer_id").withColumn("ret", F.when(F.col("_orders") > 1, F.col("ret")))
    aggs = [F.count(F.lit(1)).alias("cohort_customers")]
    aggs += [F.count_if(F.col("ret") == k).alias(f"month_{k}") for k in range(1, 13)]
    out = per.groupBy("cohort").agg(*aggs)
    return out.select((F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
                      (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
                      "cohort_customers", *[f"month_{k}" for k in range(1, 13)])


def sales_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Sales and orders per calendar month, per weekday (Sunday = 1) and per Sunday-started week.

    Rows are first summed per (day, order); the three breakdowns read that one aggregate, whose
    shuffle Spark shares between them.
    """
    u = units(spark, base)
    day_order = u.groupBy(F.to_date("bill_ts").alias("d"), "order_id").agg(F.sum("sales").alias("sales"))

    def kind(name: str, year: Column, period: Column, label: Column) -> DataFrame:
        return (day_order.groupBy(year.alias("year"), period.alias("period"), label.alias("label"))
                .agg(money_sum("sales").alias("sales"), F.countDistinct("order_id").alias("orders"))
                .select(F.lit(name).alias("kind"), F.col("year").cast("int"), F.col("period").cast("int"),
                        "label", "sales", "orders"))

    null_s = F.lit(None).cast("string")
    return (kind("month", F.year("d"), F.month("d"), null_s)
            .unionByName(kind("weekday", F.lit(None).cast("int"), F.dayofweek("d"), F.date_format("d", "EEEE")))
            .unionByName(kind("week", F.year("d"), week_of_year_sunday(F.col("d")), null_s)))


def monthly_customers_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers and orders per month (HyperLogLog++, relative sd ``rsd``)."""
    ol = read(spark, base, "order_lines", "customer_id", "order_id", "bill_ts")
    return ol.groupBy(F.year("bill_ts").alias("year"), F.month("bill_ts").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.approx_count_distinct("order_id", rsd).alias("orders"))


# ---------------------------------------------------------------------------------------------
# Ratings and regions
# ---------------------------------------------------------------------------------------------

def rating_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Mean satisfaction per store over its reviewed orders."""
    os_ = read(spark, base, "order_lines", "order_id", "delivered_store_id").distinct()
    scored = os_.join(scored_orders(spark, base), "order_id")
    per = scored.groupBy("delivered_store_id").agg(F.count(F.lit(1)).alias("orders"),
                                                   F.avg("satisfaction_score").cast("double").alias("avg_score"))
    st = stores(spark, base)
    return per.join(st, per["delivered_store_id"] == st["store_id"]).select(
        "store_id", "seller_city", "region", "orders", "avg_score")


def rating_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Mean satisfaction per category and per month of the order's first bill."""
    ol = read(spark, base, "order_lines", "order_id", "product_id", "bill_ts")
    sc = scored_orders(spark, base)
    oc = ol.join(categories(spark, base), "product_id").select("order_id", "category").distinct().join(sc, "order_id")
    by_cat = oc.groupBy("category").agg(F.count(F.lit(1)).alias("orders"),
                                        F.avg("satisfaction_score").cast("double").alias("avg_score"))
    first = ol.groupBy("order_id").agg(F.min("bill_ts").alias("_t")).join(sc, "order_id")
    by_month = first.groupBy(F.year("_t").alias("year"), F.month("_t").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("satisfaction_score").cast("double").alias("avg_score"))
    ns, ni = F.lit(None).cast("string"), F.lit(None).cast("int")
    return (by_cat.select(F.lit("category").alias("kind"), "category", ni.alias("year"), ni.alias("month"), "orders", "avg_score")
            .unionByName(by_month.select(F.lit("month").alias("kind"), ns.alias("category"), F.col("year").cast("int"),
                                         F.col("month").cast("int"), "orders", "avg_score")))


def score_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Orders per satisfaction score, their share, and the overall mean score."""
    per = scored_orders(spark, base).groupBy(F.col("satisfaction_score").alias("score")).agg(F.count(F.lit(1)).alias("orders"))
    allw = Window.partitionBy()
    return per.select("score", "orders",
                      pct(F.col("orders"), F.sum("orders").over(allw)).alias("share_pct"),
                      (F.sum(F.col("score") * F.col("orders")).over(allw) / F.sum("orders").over(allw)).cast("double")
                      .alias("mean_score"))


def categories_per_bill_region(spark: SparkSession, base: str) -> DataFrame:
    """Per month and store region: grouped lines per order (basket breadth)."""
    lines = group_lines(read(spark, base, "order_lines", *LINE_KEYS))
    j = (lines.join(categories(spark, base), "product_id")
              .join(stores(spark, base).withColumnRenamed("store_id", "delivered_store_id"), "delivered_store_id"))
    per = j.groupBy(F.year("bill_ts").alias("year"), F.month("bill_ts").alias("month"), "region").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"))
    return per.withColumn("per_order", (F.col("lines") / F.col("orders")).cast("double"))


def total_payment(spark: SparkSession, base: str) -> DataFrame:
    """Total paid on the orders that survive cleaning (payments of dropped or unknown orders excluded)."""
    kept = clean_orders(spark, base).select("order_id").distinct()
    op = read(spark, base, "order_payments", "order_id", "payment_value")
    return op.join(kept, "order_id", "left_semi").agg(money_sum("payment_value").alias("paid"))


def profit_pct(spark: SparkSession, base: str) -> DataFrame:
    """Profit percent of the cleaned lines: 100 x (sum of totals - sum of unit cost) / sum of totals.

    Cost is taken once per line, not per unit: this figure is defined on line prices.
    """
    lines = clean_orders(spark, base)
    agg = lines.agg(F.sum("total_amounts").alias("_t"), F.sum("cost_per_unit").alias("_c"))
    return agg.select(pct(F.col("_t") - F.col("_c"), F.col("_t")).alias("profit_pct"))


def avg_categories_per_order(spark: SparkSession, base: str) -> DataFrame:
    """Mean number of distinct product categories per cleaned order (basket breadth).

    Lines whose product has no product_info row drop out; an order whose remaining lines have
    no category counts as 0.  Distinct categories are counted per order with map-side
    de-duplication, so a very large order is spread over the (order, category) groups.
    """
    lines = clean_orders(spark, base).select("order_id", "product_id")
    per = (lines.join(categories(spark, base), "product_id").groupBy("order_id")
                .agg(F.countDistinct("category").alias("categories")))
    return per.agg(F.avg("categories").cast("double").alias("avg_categories_per_order"),
                   F.count(F.lit(1)).alias("orders"))


def sales_by_store_month(spark: SparkSession, base: str) -> DataFrame:
    """Sales, profit, orders and units per delivering store and calendar month of the bill.

    A store-performance trend over the uncleaned unit rows.  Rows are first summed per (store,
    month, order), a partial aggregate, so a store carrying a large share of all rows is reduced
    on the map side before its distinct orders are counted.
    """
    u = units(spark, base).where(F.col("bill_ts").isNotNull())
    per_order = (u.groupBy("delivered_store_id", F.year("bill_ts").alias("year"), F.month("bill_ts").alias("month"),
                           "order_id")
                  .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("units")))
    return (per_order.groupBy(F.col("delivered_store_id").alias("store_id"), F.col("year").cast("int").alias("year"),
                              F.col("month").cast("int").alias("month"))
            .agg(money_sum("sales").alias("sales"), money_sum("profit").alias("profit"),
                 F.count("order_id").alias("orders"), F.sum("units").alias("units")))


def store_category_sales(spark: SparkSession, base: str) -> DataFrame:
    """Each store's sales per category, with the category's share in the store and in the whole chain.

    Unit rows are reduced to orders first, so a busy store is added up on the map side.
    """
    j = units(spark, base).join(categories(spark, base), "product_id")
    per_order = j.groupBy("delivered_store_id", "category", "order_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    per = per_order.groupBy("delivered_store_id", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), money_sum("sales").alias("sales"), money_sum("profit").alias("profit"))
    store, chain = Window.partitionBy("delivered_store_id"), Window.partitionBy("category")
    total = per.agg(F.sum("sales")).scalar()
    rank = F.row_number().over(store.orderBy(F.desc("sales"), "category"))
    return per.select("delivered_store_id", "category", "orders", "units", "sales", "profit",
                      pct(F.col("sales"), F.sum("sales").over(store)).alias("store_pct"), pct(F.sum("sales").over(chain), total).alias("chain_pct"),
                      rank.cast("int").alias("rank"))
