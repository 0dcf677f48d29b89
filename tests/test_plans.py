"""Physical-plan properties: built-in expressions only, pruned scans, no Cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tallyspark.plans import cards, profiling, retail, workforce


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


RELATIONAL = [retail.kpi_totals, retail.orders_by_channel, retail.sales_by_gender, retail.clean_orders,
              retail.joined_lines, retail.cohort_first_return, retail.sales_by_period, retail.rating_by_store,
              retail.new_vs_existing_revenue, retail.order_conflicts, workforce.final_data, workforce.sex_ratio_by_dept,
              workforce.department_staffing, cards.spend_by_month_city]


@pytest.mark.parametrize("fn", RELATIONAL, ids=[f.__name__ for f in RELATIONAL])
def test_no_python_udfs_or_cartesian_products(spark, small, fn):
    text = plan_text(fn(spark, small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(retail.orders_by_channel(spark, small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas, text
    cols = set(re.findall(r"(\w+):", schemas[0]))
    assert cols == {"order_id", "channel", "mrp", "discount"}


def test_conflict_checks_use_hash_aggregation(spark, small):
    text = plan_text(retail.order_conflicts(spark, small))
    assert "SortAggregate" not in text and "HashAggregate" in text


def test_fixed_dimensions_are_broadcast(spark, small):
    text = plan_text(retail.categories_per_bill_region(spark, small))
    assert text.count("BroadcastExchange") >= 2


SCALAR_FIGURES = [retail.kpi_totals, retail.customer_averages, retail.top10_expensive, retail.all_channel_customers,
                  workforce.workforce_kpis, workforce.top_salary_rows, workforce.project_load, workforce.age_histogram,
                  cards.clean_join, profiling.duplicates, profiling.density_by_label]


@pytest.mark.parametrize("fn", SCALAR_FIGURES, ids=[f.__name__ for f in SCALAR_FIGURES])
def test_scalar_figures_need_no_nested_loop_join(spark, small, fn):
    text = plan_text(fn(spark, small))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_pairs_join_on_order_and_bucket(spark, small):
    op = spark.read.parquet(f"{small}/order_lines.parquet").select("order_id", "product_id").distinct()
    text = plan_text(retail.pairs_among(op))
    assert re.search(r"Left keys \[2\]: \[order_id#\d+, _s#\d+\]", text), text
