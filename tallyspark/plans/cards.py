"""Card portfolio: the cleaned holder x spend x repayment table and the spend reports.

``card_ledger`` holds spends and repayments together.  The portfolio's convention pairs the
n-th spend with the n-th repayment (both counted in serial-number order, repayments without a
customer left out), whatever customer the repayment names.  The numbering is a distributed row
index (:func:`tallyspark.operators.rank.row_number`), so it does not funnel the ledger through one
task.  Day texts read as `dd-Mon-yy`; anything else becomes NULL and is reported by the
quarantine job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import parse_day_mon_yy
from tallyspark.functions.numeric import money_sum
from tallyspark.operators.pick import first_per_key
from tallyspark.operators.rank import row_number, top_k
from tallyspark.sources.published import publish
from tallyspark.sources.tables import read

# Product name misspelling in the holder file and its correction.
PRODUCT_FIXES = {"Platimum": "Platinum"}

# Age groups, closed left and open right: (lower, upper, label).
AGE_GROUPS = ((0, 20, "<20"), (20, 30, "20-29"), (30, 40, "30-39"), (40, 50, "40-49"), (50, 60, "50-59"),
              (60, 70, "60-69"), (70, 120, "70+"))

# Four-month bands of the year: (first month, last month, label).
MONTH_BANDS = ((1, 4, "Jan-Apr"), (5, 8, "May-Aug"), (9, 12, "Sep-Dec"))

CLEAN_COLUMNS = ["serial", "customer_no", "customer", "age", "city", "product", "credit_limit", "spend_month",
                 "spend_type", "spend_amount", "repay_month", "repay_amount"]


def holders(spark: SparkSession, base: str) -> DataFrame:
    """Card holders with misspelt product names corrected."""
    h = read(spark, base, "card_holders", "customer_no", "customer", "age", "city", "product", "credit_limit")
    product = F.col("product")
    for wrong, right in PRODUCT_FIXES.items():
        product = F.when(F.col("product") == wrong, F.lit(right)).otherwise(product)
    return h.withColumn("product", product)


def numbered(ledger: DataFrame) -> DataFrame:
    """Number ledger rows 1, 2, ... in serial-number order (distributed)."""
    return row_number(ledger, [F.col("sl_no").asc()], "n")


def clean_join(spark: SparkSession, base: str) -> DataFrame:
    """Holders x spends (on customer) x repayments (on pairing number), ages imputed, amounts capped.

    Ages under 18 take the mean age of all under-18 output rows; a spend above the credit limit
    becomes half the limit; a repayment above the limit becomes the limit.
    """
    ledger = read(spark, base, "card_ledger", "kind", "sl_no", "customer", "month", "spend_type", "amount")
    spends = numbered(ledger.where(F.col("kind") == "spend")).select(
        "n", F.col("customer").alias("_sc"), F.col("month").alias("_sm"), "spend_type", F.col("amount").alias("_sa"))
    repays = numbered(ledger.where((F.col("kind") == "repayment") & F.col("customer").isNotNull())).select(
        "n", F.col("month").alias("_rm"), F.col("amount").alias("_ra"))
    j = (holders(spark, base).join(spends, F.col("customer") == F.col("_sc"))
         .join(repays, "n"))
    minor_age = j.where(F.col("age") < 18).agg(F.avg("age").cast("double")).scalar()
    limit = F.col("credit_limit")
    return j.select(
        F.col("n").alias("serial"), "customer_no", "customer",
        F.when(F.col("age") < 18, minor_age).otherwise(F.col("age").cast("double")).alias("age"),
        "city", "product", "credit_limit",
        parse_day_mon_yy(F.col("_sm")).alias("spend_month"), "spend_type",
        F.when(F.col("_sa") > limit, limit / 2).otherwise(F.col("_sa")).cast("decimal(16,2)").alias("spend_amount"),
        parse_day_mon_yy(F.col("_rm")).alias("repay_month"),
        F.when(F.col("_ra") > limit, limit).otherwise(F.col("_ra")).cast("decimal(16,2)").alias("repay_amount"))


def month_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows whose month text is not a real `dd-Mon-yy` day (NULL included)."""
    ledger = read(spark, base, "card_ledger", "kind", "sl_no", "customer", "month", "spend_type", "amount")
    return ledger.where(parse_day_mon_yy(F.col("month")).isNull())


def run_clean_join(spark: SparkSession, base: str, out_dir: str) -> None:
    """Publish the cleaned table (``joined``) and the quarantined ledger rows (``quarantine``) in ``out_dir``."""
    publish(spark, out_dir, {"joined": clean_join(spark, base), "quarantine": month_quarantine(spark, base)})


def _trunc_mean(col: str) -> Column:
    """Mean of a two-decimal amount truncated toward zero to an integer, computed exactly in cents."""
    cents = F.sum(F.col(col) * 100).cast("long")
    d = F.count(col).cast("long") * 100
    return ((cents - cents % d) / d).cast("bigint")


def avg_monthly_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Per customer and month 1-12: truncated mean spend and repayment, 0 where absent."""
    rows = clean_join(spark, base)
    per = (rows.where(F.col("spend_month").isNotNull())
           .groupBy("customer", F.month("spend_month").alias("month"))
           .agg(_trunc_mean("spend_amount").alias("avg_spend"), _trunc_mean("repay_amount").alias("avg_repayment")))
    grid = rows.select("customer").distinct().select("customer", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return grid.join(per, ["customer", "month"], "left").fillna(0, ["avg_spend", "avg_repayment"]).select(
        "customer", F.col("month").cast("int"), "avg_spend", "avg_repayment")


def monthly_profit(spark: SparkSession, base: str, rate: str = "0.029") -> DataFrame:
    """Per spend month: ``rate`` x the summed positive excess of repayment over spend, truncated."""
    rows = clean_join(spark, base).withColumn("excess", F.col("repay_amount") - F.col("spend_amount"))
    per = (rows.where((F.col("excess") > 0) & F.col("spend_month").isNotNull())
           .groupBy(F.month("spend_month").alias("month")).agg(F.sum("excess").cast("decimal(30,2)").alias("_x")))
    return per.select(F.col("month").cast("int"), (F.col("_x") * F.lit(rate).cast("decimal(6,4)")).cast("bigint").alias("profit"))


def top_spend_types(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` spend types with the most rows in the cleaned table, ranked."""
    per = (clean_join(spark, base).where(F.col("spend_type").isNotNull()).groupBy("spend_type")
           .agg(F.count(F.lit(1)).alias("rows")))
    return top_k(per, k, [F.col("rows").desc(), F.col("spend_type")]).select("rank", "spend_type", "rows")


def age_group(age: Column) -> Column:
    """Age-group label for an age, bins closed on the left."""
    expr = None
    for lo, hi, label in AGE_GROUPS:
        cond = (age >= lo) & (age < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def top_spend_groups(spark: SparkSession, base: str) -> DataFrame:
    """The city, the product and the age group with the largest total spend (ties: smaller name)."""
    rows = clean_join(spark, base).withColumn("age_group", age_group(F.col("age")))
    parts = []
    for kind in ("city", "product", "age_group"):
        per = rows.where(F.col(kind).isNotNull()).groupBy(F.col(kind).alias("grp")).agg(money_sum("spend_amount").alias("spend"))
        best = first_per_key(per.withColumn("kind", F.lit(kind)), ["kind"], [-F.col("spend"), F.col("grp")], ["grp", "spend"])
        parts.append(best)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "grp", "spend")


def top_repayers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total repayment, with the amount written with thousands separators."""
    per = clean_join(spark, base).groupBy("customer").agg(money_sum("repay_amount").alias("repaid"))
    top = top_k(per, k, [F.col("repaid").desc(), F.col("customer")])
    return top.select("rank", "customer", "repaid", F.format_number("repaid", 0).alias("amount_text"))


def spend_by_city_product_year(spark: SparkSession, base: str) -> DataFrame:
    """Spend per (year of spend month, product, city): the long form of the product-by-city table."""
    rows = clean_join(spark, base).where(F.col("spend_month").isNotNull())
    return rows.groupBy(F.year("spend_month").cast("int").alias("year"), "product", "city").agg(
        money_sum("spend_amount").alias("spend"))


def month_band(month: Column) -> Column:
    """Four-month band label for a month number 1-12, bins closed on the right."""
    expr = None
    for lo, hi, label in MONTH_BANDS:
        cond = (month >= lo) & (month <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def spend_by_month_city(spark: SparkSession, base: str) -> DataFrame:
    """Spend per spend month and city, with the month's four-month band."""
    rows = clean_join(spark, base).where(F.col("spend_month").isNotNull())
    per = rows.groupBy(F.month("spend_month").cast("int").alias("month"), "city").agg(money_sum("spend_amount").alias("spend"))
    return per.select("month", "city", month_band(F.col("month")).alias("band"), "spend")


def spend_by_month_product(spark: SparkSession, base: str) -> DataFrame:
    """Spend and rows per spend month and product (seasonality)."""
    rows = clean_join(spark, base).where(F.col("spend_month").isNotNull())
    return rows.groupBy(F.month("spend_month").cast("int").alias("month"), "product").agg(
        money_sum("spend_amount").alias("spend"), F.count(F.lit(1)).alias("rows"))


# Spend type reported by default by the yearly single-type report.
DEFAULT_SPEND_TYPE = "AIR TICKET"


def type_spend_by_year(spark: SparkSession, base: str, spend_type: str = DEFAULT_SPEND_TYPE) -> DataFrame:
    """Spend per year of spend month for one spend type."""
    rows = clean_join(spark, base).where((F.col("spend_type") == spend_type) & F.col("spend_month").isNotNull())
    return rows.groupBy(F.year("spend_month").cast("int").alias("year")).agg(money_sum("spend_amount").alias("spend"))


def top3_repayers(spark: SparkSession, base: str, product: str = "Gold", period: str = "Year") -> DataFrame:
    """Top three customers by repayment within each (repayment year or month, city) for one product."""
    if period == "Year":
        p = F.year("repay_month")
    elif period == "Month":
        p = F.month("repay_month")
    else:
        raise ValueError(f"period must be 'Year' or 'Month', not {period!r}")
    rows = clean_join(spark, base).where((F.col("product") == product) & F.col("repay_month").isNotNull())
    per = rows.groupBy(p.cast("int").alias("period"), "city", "customer").agg(money_sum("repay_amount").alias("repaid"))
    rank = F.row_number().over(Window.partitionBy("period", "city").orderBy(F.col("repaid").desc(), F.col("customer")))
    return per.withColumn("rank", rank.cast("int")).where(F.col("rank") <= 3).select("period", "city", "customer", "repaid", "rank")


def distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers among the cleaned, paired spend and repayment rows."""
    return clean_join(spark, base).agg(F.countDistinct("customer").alias("customers"))

