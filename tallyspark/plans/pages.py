"""Landed product pages: raw cards, per-kilogram prices, price and discount rankings, page summary.

HTML is parsed once per page inside Spark tasks (:mod:`tallyspark.sources.html`); everything after
that -- number reading, pack-size conversion, de-duplication and ranking -- is plain DataFrame
work.  Prices per kilogram are whole units, truncated, computed with integer arithmetic so no
rounding of an intermediate quotient can move a value across a unit boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import trim_space
from tallyspark.operators.pick import first_per_key
from tallyspark.operators.rank import top_k
from tallyspark.session import staging_path
from tallyspark.sources.html import extract_cards, extract_landmarks
from tallyspark.sources.published import publish
from tallyspark.sources.tables import read

# Currency sign printed before prices on the landed pages.
CURRENCY_SIGN = "₹"
# Pack size: a number and a unit of g or kg, any case, optional space.
PACK_PATTERN = r"^([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*([kK][gG]|[gG])$"
NUMBER_PATTERN = r"^[0-9]+(?:\.[0-9]+)?$"
_SCALE = 10 ** 6


def pages(spark: SparkSession, base: str) -> DataFrame:
    """The stored product pages: page id, url and html text."""
    return read(spark, base, "product_pages", "page_id", "url", "html")


def product_cards(spark: SparkSession, base: str) -> DataFrame:
    """One row per product card on every page (pages fetched twice give their cards twice)."""
    return extract_cards(pages(spark, base))


def _number(text: Column) -> Column:
    """An amount of up to 18 whole digits; NULL for anything else."""
    t = trim_space(F.regexp_replace(text, CURRENCY_SIGN, ""))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(24,6)"))


def _pack_grams_scaled(pack: Column) -> Column:
    """Pack size in grams x 10^6 as a long (exact for up to six decimals); NULL if not g or kg, or beyond all measure."""
    t = trim_space(pack)
    num = F.regexp_extract(t, PACK_PATTERN, 1).try_cast("decimal(24,6)")
    unit = F.lower(F.regexp_extract(t, PACK_PATTERN, 2))
    grams = F.when(unit == "kg", num * 1000).when(unit == "g", num)
    return F.when(t.rlike(PACK_PATTERN), (grams * _SCALE).try_cast("long"))


def _per_kg(amount: Column, grams_scaled: Column) -> Column:
    """floor(amount / kg) with amount >= 0: (amount x 1000 x 10^6) div (grams x 10^6); NULL if that fits no long."""
    a = amount * F.lit(1000 * _SCALE).cast("decimal(10,0)")
    g = grams_scaled.cast("decimal(19,0)")
    return ((a - a % g) / g).try_cast("bigint")


def _price_per_kg(pack: Column, price: Column) -> Column:
    """Whole price per kilogram of a card, NULL unless it has a non-zero pack size in g or kg and a readable price."""
    g = _pack_grams_scaled(pack)
    return F.when(g > 0, _per_kg(_number(price), g))


def priced_cards(cards: DataFrame) -> DataFrame:
    """Cards with a readable pack size and price: name trimmed, prices per kg as whole units."""
    mrp = F.coalesce(_price_per_kg(F.col("pack"), F.col("mrp")), F.lit(0).cast("bigint"))
    return cards.select("page_id", "pos", trim_space(F.col("name")).alias("name"), _price_per_kg(F.col("pack"), F.col("price")).alias("price_per_kg"),
                        mrp.alias("mrp_per_kg")).where(F.col("price_per_kg").isNotNull())


def first_prices(cards: DataFrame) -> DataFrame:
    """One priced row per product name: the first card by page_id, then position on the page."""
    return first_per_key(priced_cards(cards), ["name"], [F.col("page_id"), F.col("pos")], ["price_per_kg", "mrp_per_kg", "page_id"]) \
        .select("name", "price_per_kg", "mrp_per_kg", "page_id")


def product_prices(spark: SparkSession, base: str) -> DataFrame:
    """One priced row per product name on the landed pages."""
    return first_prices(product_cards(spark, base))


def price_history(spark: SparkSession, base: str) -> DataFrame:
    """The periods in which each product kept one price per kilogram, across page fetches.

    Of several offers at one fetch the first by page and position counts, so what is left per
    product is one row per fetch time.  A price that returns later begins a new period.
    """
    fetched = read(spark, base, "product_pages", "page_id", "fetched_at")
    offers = priced_cards(product_cards(spark, base)).where(F.col("name") != "").join(fetched, "page_id")
    offers = first_per_key(offers, ["name", "fetched_at"], [F.col("page_id"), F.col("pos")], ["price_per_kg"])
    in_time = Window.partitionBy("name").orderBy("fetched_at")
    begins = F.coalesce(F.lag("price_per_kg").over(in_time) != F.col("price_per_kg"), F.lit(True))
    periods = (offers.withColumn("_begins", begins).withColumn("_period", F.count_if("_begins").over(in_time))
               .groupBy("name", "_period", "price_per_kg").agg(F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("offers")))
    in_turn = Window.partitionBy("name").orderBy("valid_from")
    return periods.select("name", "valid_from", F.lead("valid_from").over(in_turn).alias("valid_to"), "price_per_kg",
                          (F.col("price_per_kg") - F.lag("price_per_kg").over(in_turn)).alias("change"), "offers")


def summarise(marks: DataFrame) -> DataFrame:
    """Per parsed page: landmarks, cards, usable cards and a status."""
    usable = F.filter("card_list", lambda c: _price_per_kg(c["pack"], c["price"]).isNotNull())
    out = marks.select("page_id", "url", "title", "h1", "nav_links", F.size("card_list").cast("int").alias("cards"), F.size(usable).cast("int").alias("usable"))
    status = F.when(F.col("cards") == 0, "no_cards").when(F.col("usable") == 0, "no_usable").otherwise("ok")
    return out.withColumn("status", status)


def page_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per page: title, first h1, nav link texts, cards, usable cards and a status."""
    return summarise(extract_landmarks(pages(spark, base)))


def run_product_prices(spark: SparkSession, base: str, out_dir: str) -> None:
    """Publish the ``products`` table and the ``pages_without_cards`` (no usable card) in ``out_dir``; pages are parsed once."""
    path = staging_path(spark, "parsed-pages")
    extract_landmarks(pages(spark, base)).write.parquet(path)
    marks = spark.read.parquet(path)
    cards = marks.select("page_id", F.explode("card_list").alias("card")).select("page_id", "card.*")
    without = summarise(marks).where(F.col("status") != "ok").select("page_id", "url", "status")
    publish(spark, out_dir, {"products": first_prices(cards), "pages_without_cards": without})


def price_rankings(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most and least expensive products per kilogram (ties by name)."""
    prices = product_prices(spark, base)
    top = top_k(prices, k, [F.col("price_per_kg").desc(), F.col("name")]).withColumn("side", F.lit("top"))
    bottom = top_k(prices, k, [F.col("price_per_kg").asc(), F.col("name")]).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select("side", "rank", "name", "price_per_kg")


def discount_rankings(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Among products with an MRP: the ``k`` largest and smallest discounts per kilogram."""
    prices = product_prices(spark, base).where(F.col("mrp_per_kg") != 0) \
        .withColumn("discount", F.col("mrp_per_kg") - F.col("price_per_kg"))
    top = top_k(prices, k, [F.col("discount").desc(), F.col("name")]).withColumn("side", F.lit("top"))
    bottom = top_k(prices, k, [F.col("discount").asc(), F.col("name")]).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select("side", "rank", "name", "price_per_kg", "mrp_per_kg", "discount")
