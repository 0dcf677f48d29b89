"""Parquet table access with the column types the jobs rely on.

Tables live as ``<base>/<name>.parquet``.  Reading goes through :func:`read` so that every job
selects only the columns it uses (the Parquet scan then reads only those) and money columns
keep their decimal types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RETAIL_TABLES = ("order_lines", "order_payments", "order_reviews", "shoppers", "product_info", "store_info")
WORKFORCE_TABLES = ("employees", "dept_emp", "hr_codes")
CARD_TABLES = ("card_holders", "card_ledger")
PAGE_TABLES = ("product_pages",)
ALL_TABLES = RETAIL_TABLES + WORKFORCE_TABLES + CARD_TABLES + PAGE_TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Read one table; with ``columns`` only those are projected (pruned at the scan)."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df
