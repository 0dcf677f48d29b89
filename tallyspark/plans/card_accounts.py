"""Card accounts month by month: amounts, running balance, limit breaches and months without repayment.

Spends and repayments are first summed per holder and month. That leaves at most one row for each month of the
hundred years that two-digit years can name, however many entries a holder has, so the running figures are plain windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import parse_day_mon_yy
from tallyspark.sources.tables import read

AMOUNT = "decimal(38,3)"


def account_entries(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows with their day and holders; ``left_out`` gives the reason why a row can't be booked, else NULL.

    A spend above the credit limit counts as half the limit, a repayment above it as the limit.
    A customer text shared by several holders books the row to each of them.
    """
    ledger = read(spark, base, "card_ledger", "kind", "sl_no", "customer", "month", "spend_type", "amount").where(F.col("kind").isin("spend", "repayment"))
    holders = read(spark, base, "card_holders", "customer_no", "customer", "credit_limit")
    limit, amount = F.col("credit_limit"), F.col("amount").cast(AMOUNT)
    capped = F.when(F.col("amount") <= limit, amount).when(F.col("kind") == "spend", (limit / 2).cast(AMOUNT)).otherwise(limit.cast(AMOUNT))
    reason = (F.when(F.col("customer").isNull(), "no customer").when(F.col("customer_no").isNull(), "unknown customer")
              .when(F.col("day").isNull(), "unreadable month"))
    return ledger.withColumn("day", parse_day_mon_yy(F.col("month"))).join(holders, "customer", "left").withColumns({"booked": capped, "left_out": reason})


def left_out_entries(entries: DataFrame) -> DataFrame:
    """Ledger rows that no account has, with the reason."""
    return entries.where(F.col("left_out").isNotNull()).select("kind", "sl_no", "customer", "month", "spend_type", "amount", F.col("left_out").alias("reason")).distinct()


def account_months(entries: DataFrame) -> DataFrame:
    """One row per holder and calendar month, from the first entry to the last, quiet months included."""
    zero = F.lit(0).cast(AMOUNT)
    spent, repaid = (F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("booked"))), zero).cast(AMOUNT) for kind in ("spend", "repayment"))
    number = F.year("day") * 12 + F.month("day") - 1
    busy = entries.where(F.col("left_out").isNull()).groupBy("customer_no", "credit_limit", number.alias("at")).agg(spent.alias("spent"), repaid.alias("repaid"))
    so_far = Window.partitionBy("customer_no").orderBy("at")
    last_repaid = F.max(F.when(F.col("repaid") != 0, F.col("at"))).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    running = busy.select(
        "*", F.sum(F.col("spent") - F.col("repaid")).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).cast(AMOUNT).alias("balance"),
        F.coalesce(last_repaid, F.min("at").over(Window.partitionBy("customer_no")) - 1).alias("paid_at"),
        (F.coalesce(F.lead("at").over(so_far), F.col("at") + 1) - 1).alias("until"))
    # A month with entries stands for itself and for the quiet months after it.
    months = running.withColumn("m", F.explode(F.sequence("at", "until")))
    in_month = lambda c: F.when(F.col("m") == F.col("at"), F.col(c)).otherwise(zero)
    return months.select("customer_no", F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
                         in_month("spent").alias("spent"), in_month("repaid").cast("decimal(38,2)").alias("repaid"), "balance",
                         (F.col("balance") > F.col("credit_limit")).alias("over_limit"), (F.col("m") - F.col("paid_at")).cast("int").alias("months_unpaid"))
