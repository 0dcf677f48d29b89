"""What card holders still owe, and spends that are out of line with their habits.

Both jobs sum a holder's entries per day first.  Two-digit years name at most a hundred years of days, so the running
figures of one holder stay small however many entries there are, and the entries themselves are spread by holder and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import parse_day_mon_yy
from tallyspark.plans.card_accounts import AMOUNT
from tallyspark.sources.tables import read


def payable_entries(entries: DataFrame) -> DataFrame:
    """Account entries, those that book nothing (an amount or limit of 0 or less) marked as left out too."""
    return entries.withColumn("left_out", F.coalesce("left_out", F.when(F.col("booked") <= 0, "nothing to book")))


def settlements(entries: DataFrame) -> DataFrame:
    """Each spend with the day on which the holder's repayments had covered it, oldest spends first, and what stays unpaid.

    On one scale of money per holder, a spend ends at the sum of all spends up to it, and a day of repayments at the sum
    of all repayments up to it.  A spend is settled by the first repayment day that ends at or beyond its own end.
    """
    booked = entries.where(F.col("left_out").isNull()).select("customer_no", "kind", "sl_no", "day", "booked")
    is_spend = F.col("kind") == "spend"
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("booked"))), F.lit(0)).cast(AMOUNT)
    per_day = booked.groupBy("customer_no", "day").agg(total(is_spend).alias("spent"), total(~is_spend).alias("repaid"))
    holder = Window.partitionBy("customer_no")
    days = per_day.select("customer_no", "day", "spent", "repaid", F.sum("spent").over(holder.orderBy("day")).cast(AMOUNT).alias("spent_to"),
                          F.sum("repaid").over(holder.orderBy("day")).cast(AMOUNT).alias("repaid_to"), F.sum("repaid").over(holder).cast(AMOUNT).alias("all_repaid"))

    # Ends of spend days and of repayment days on the scale; each learns the first day of either kind that reaches as far.
    end = lambda amount, to, spend_day, paid_on: F.when(F.col(amount) > 0, F.struct(F.col(to).alias("end"), spend_day.alias("spend_day"), paid_on.alias("paid_on")))
    no_day = F.lit(None).cast("date")
    ends = days.select("customer_no", F.explode(F.array(end("spent", "spent_to", F.col("day"), no_day), end("repaid", "repaid_to", no_day, F.col("day")))).alias("e"))
    as_far = holder.orderBy(F.col("end").desc())
    steps = (ends.where("e IS NOT NULL").select("customer_no", "e.*")
             .select("customer_no", F.min("spend_day").over(as_far).alias("day"), "end", F.min("paid_on").over(as_far).alias("paid_on")).where("day IS NOT NULL"))

    in_day = Window.partitionBy("customer_no", "day")
    spends = (booked.where(is_spend).withColumn("in_day", F.sum("booked").over(in_day.orderBy("sl_no")))
              .join(days.select("customer_no", "day", (F.col("spent_to") - F.col("spent")).alias("before"), "all_repaid"), ["customer_no", "day"])
              .select("customer_no", "day", "sl_no", "booked", (F.col("before") + F.col("in_day")).cast(AMOUNT).alias("end"), "all_repaid"))
    met = spends.unionByName(steps, allowMissingColumns=True).withColumn("covered_on", F.min("paid_on").over(in_day.orderBy(F.col("end").desc())))
    unpaid = F.least("booked", F.greatest(F.col("end") - F.col("all_repaid"), F.lit(0)))
    return met.where("sl_no IS NOT NULL").select(
        "customer_no", "sl_no", "day", F.col("booked").cast("decimal(16,3)").alias("amount"), unpaid.cast("decimal(16,3)").alias("unpaid"),
        F.when(F.col("covered_on").isNotNull(), F.greatest("day", "covered_on")).alias("settled_on"))


def unusual_spends(spark: SparkSession, base: str, history_days: int = 365, least_spends: int = 5, times: int = 5) -> DataFrame:
    """Spends of more than ``times`` the mean of the holder's spends in the ``history_days`` before, if these are at least ``least_spends``.

    Spends of the same day are no part of the history.  Amounts count as they stand, also above the credit limit.
    A customer text shared by several holders counts for each of them; spends without a readable day or a known customer
    are left out.  Only days with a spend that stands out are joined back to the ledger.
    """
    ledger = read(spark, base, "card_ledger", "kind", "sl_no", "customer", "month", "spend_type", "amount").where("kind = 'spend'")
    spends = (ledger.withColumn("day", parse_day_mon_yy(F.col("month"))).where("day IS NOT NULL")
              .join(read(spark, base, "card_holders", "customer_no", "customer"), "customer"))
    per_day = spends.groupBy("customer_no", "day").agg(F.count(F.lit(1)).alias("spends"), F.sum("amount").cast("decimal(28,2)").alias("spent"), F.max("amount").alias("largest"))
    earlier = Window.partitionBy("customer_no").orderBy(F.unix_date("day")).rangeBetween(-history_days, -1)
    usual = per_day.select("customer_no", "day", "largest", F.sum("spends").over(earlier).alias("earlier_spends"), F.sum("spent").over(earlier).cast("decimal(28,2)").alias("earlier_spent"))
    # Compared as products, so that exactly ``times`` the mean is never taken for more.
    beyond = lambda amount: F.col(amount) * F.col("earlier_spends") > F.col("earlier_spent") * times
    days = usual.where((F.col("earlier_spends") >= least_spends) & beyond("largest")).drop("largest")
    return spends.join(days, ["customer_no", "day"]).where(beyond("amount")).select(
        "customer_no", "sl_no", "day", "spend_type", "amount", "earlier_spends", (F.col("earlier_spent").cast("double") / F.col("earlier_spends")).alias("usual_amount"))
