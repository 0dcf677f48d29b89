"""Cross-selling offers: what customers lack that sells together with what they have.

Two products sell together in every order that holds both. A customer's offers are the five
products with the highest such count beside any product the customer owns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.rank import row_number
from tallyspark.plans.retail import categories, pairs_among
from tallyspark.session import staging_path
from tallyspark.sources.tables import read

#: Offers per customer.
OFFERS = 5
#: Partners of a product that the first pass looks at; each further pass looks at four times as many.
FIRST_REACH = 10


def _staged(frame: DataFrame, name: str) -> DataFrame:
    path = staging_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """The different values of a text column, each with its place in their order as ``number``."""
    return _staged(row_number(rows.select(name).where(F.col(name).isNotNull()).distinct(), [F.col(name)], "number"), f"numbered-{name}")


def partner_table(order_products: DataFrame) -> DataFrame:
    """Products sold together with each product ``own``, with the number of orders, best first from place 1."""
    pairs = pairs_among(order_products)
    both = pairs.select(F.col("product_a").alias("own"), F.col("product_b").alias("product_id"), "orders").unionByName(
        pairs.select(F.col("product_b").alias("own"), F.col("product_a").alias("product_id"), "orders"))
    best_first = Window.partitionBy("own").orderBy(F.col("orders").desc(), "product_id")
    return both.withColumn("place", F.row_number().over(best_first))


def free_partners(owned: DataFrame, partners: DataFrame, offers: int = OFFERS, reach: int = FIRST_REACH) -> DataFrame:
    """For each customer and owned product, its ``offers`` best partners that the customer lacks.

    A product further down such a list can't be among the customer's best: those before it are
    at least as good. So only the head of each partner list is met with a customer's products, and it is
    made longer only for products whose head the customer owns almost whole. Neither a customer with many products nor a product with many partners
    is paired with everything.
    """
    waiting, found = owned.withColumnRenamed("product_id", "own"), None
    while True:
        head = partners.where(F.col("place") <= reach)
        free = (waiting.join(head, "own").join(owned, ["customer_id", "product_id"], "left_anti").groupBy("customer_id", "own")
                .agg(F.slice(F.sort_array(F.collect_list(F.struct("place", "product_id", "orders"))), 1, offers).alias("free")))
        free = _staged(free, "free-partners")
        found = free if found is None else found.unionByName(free)
        longer = partners.where(F.col("place") == reach + 1).select("own")
        done = free.where(F.size("free") == offers).select("customer_id", "own")
        waiting = _staged(waiting.join(longer, "own", "left_semi").join(done, ["customer_id", "own"], "left_anti"), "open-partners")
        if waiting.isEmpty():
            return found.select("customer_id", "own", F.explode("free").alias("one")).select("customer_id", "own", "one.product_id", "one.orders")
        reach *= 4


def cross_sell_offers(spark: SparkSession, base: str, offers: int = OFFERS) -> DataFrame:
    """Up to ``offers`` products per customer, with the owned product that speaks most for each.

    Runs on all till rows as they are; rows without a customer still count for what sells
    together. Ties go to the smaller product id. Products and customers are numbered in the order of their ids and
    named again at the end, so that the many pairs in between are numbers, a fraction of the size.
    """
    rows = read(spark, base, "order_lines", "customer_id", "order_id", "product_id")
    products, customers = numbered(rows, "product_id"), numbered(rows, "customer_id")
    sold = rows.select("order_id", "product_id").distinct().join(products, "product_id").select("order_id", F.col("number").alias("product_id"))
    partners = _staged(partner_table(sold), "partners")
    bought = rows.select("customer_id", "product_id").distinct().join(products.withColumnRenamed("number", "product"), "product_id")
    owned = _staged(bought.join(customers, "customer_id").select(F.col("number").alias("customer_id"), F.col("product").alias("product_id")), "owned-products")
    why = F.min(F.struct((-F.col("orders")).alias("less"), "own"))
    best = free_partners(owned, partners, offers).groupBy("customer_id", "product_id").agg(why.alias("why")).select(
        "customer_id", "product_id", F.col("why.own").alias("because_product_id"), (-F.col("why.less")).alias("orders_together"))
    order = Window.partitionBy("customer_id").orderBy(F.col("orders_together").desc(), "product_id")
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= offers)
    offered = products.join(categories(spark, base), "product_id", "left").select("product_id", "category", F.col("number").alias("offered"))
    owner = products.select(F.col("product_id").alias("because_product_id"), F.col("number").alias("because"))
    return (top.withColumnsRenamed({"product_id": "offered", "because_product_id": "because", "customer_id": "number"})
            .join(offered, "offered").join(owner, "because").join(customers, "number")
            .select("customer_id", "rank", "product_id", "category", "because_product_id", "orders_together"))
