"""The jobs that publish tables, run end to end: write every output, then read the main one back.

Each function takes a target folder, where a rerun replaces the earlier output; without one it
writes to a fresh folder in the shared staging area.  Jobs with several tables replace them all at once
(:mod:`tallyspark.sources.published`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans import attrition_risk, card_accounts, card_watch, cards, churn, cross_sell, customers, forecast, pages, retail, unit_loads, workforce
from tallyspark.session import staging_path
from tallyspark.sources.published import publish, published
from tallyspark.sources.tables import read


def clean_orders(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Cleaned order lines; payments per order and type and the orders dropped by each rule lie beside them."""
    out = out or staging_path(spark, "clean-orders")
    retail.run_clean_orders(spark, base, out)
    return published(spark, out, "lines")


def joined_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The star-joined line table."""
    return retail.run_joined_lines(spark, base, out or staging_path(spark, "joined-lines"))


def final_data(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The joined workforce file as CSV, with its reference day beside it."""
    out = out or staging_path(spark, "workforce-final")
    workforce.run_final_data(spark, base, out)
    return workforce.reload_final_csv(spark, out)[0]


def clean_join(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Cards, spends and repayments joined, with the ledger rows of unreadable months beside them."""
    out = out or staging_path(spark, "card-join")
    cards.run_clean_join(spark, base, out)
    return published(spark, out, "joined")


def month_quarantine(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ledger rows whose month does not read as a day."""
    out = out or staging_path(spark, "card-quarantine")
    cards.month_quarantine(spark, base).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def product_prices(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Priced products, with the pages that gave no usable card beside them."""
    out = out or staging_path(spark, "product-prices")
    pages.run_product_prices(spark, base, out)
    return published(spark, out, "products")


def price_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The price history of scraped products."""
    out = out or staging_path(spark, "price-history")
    pages.price_history(spark, base).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def attrition_scores(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Predictions beside the employee numbers."""
    out = out or staging_path(spark, "attrition-scores")
    churn.score_batch(spark, base).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def cross_sell_offers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The campaign list of products to offer to each customer."""
    out = out or staging_path(spark, "cross-sell-offers")
    publish(spark, out, {"offers": cross_sell.cross_sell_offers(spark, base)})
    return published(spark, out, "offers")


def account_months(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Card accounts month by month, with the ledger rows that no account has beside them."""
    out = out or staging_path(spark, "account-months")
    entries = card_accounts.account_entries(spark, base)
    publish(spark, out, {"accounts": card_accounts.account_months(entries), "left_out": card_accounts.left_out_entries(entries)})
    return published(spark, out, "accounts")


def customer_profile(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The customer table for campaigns."""
    out = out or staging_path(spark, "customer-profile")
    publish(spark, out, {"customers": customers.customer_profile(spark, base)})
    return published(spark, out, "customers")


def card_settlements(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """When each card spend was paid off, with the ledger rows left out beside it."""
    out = out or staging_path(spark, "card-settlements")
    entries = card_watch.payable_entries(card_accounts.account_entries(spark, base))
    publish(spark, out, {"settlements": card_watch.settlements(entries), "left_out": card_accounts.left_out_entries(entries)})
    return published(spark, out, "settlements")


def unique_units(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Unit rows without double loads, with the rows removed per landing day beside them."""
    out = out or staging_path(spark, "unique-units")
    rows = read(spark, base, "order_lines")
    publish(spark, out, {"units": unit_loads.unique_units(rows), "removed": lambda written: unit_loads.removed_per_day(rows, written["units"])})
    return published(spark, out, "units")


def sales_forecast(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Monthly sales forecasts per store and category, with the test error per level beside them."""
    out = out or staging_path(spark, "sales-forecast")
    table = forecast.forecasts(forecast.monthly_series(spark, base))
    publish(spark, out, {"forecasts": table, "test_errors": lambda written: forecast.errors_in_test(written["forecasts"])})
    return published(spark, out, "forecasts")


def staff_at_risk(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Staff ranked by their risk of leaving, with the result of the test year beside them."""
    out = out or staging_path(spark, "staff-at-risk")
    publish(spark, out, {"staff": attrition_risk.attrition_risk(spark, base), "test_result": lambda written: attrition_risk.leavers_found(written["staff"])})
    return published(spark, out, "staff")
