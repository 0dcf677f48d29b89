"""Retail reports against their reference SQL, on the small tables and on the odd-rows copy."""

from __future__ import annotations

import pytest

from tallyspark.plans import retail as R
from tallyspark.plans import retail_sql as Q
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (R.store_category_sales, Q.STORE_CATEGORY_SALES_SQL),
    (R.orders_by_city, Q.ORDERS_BY_CITY_SQL),
    (R.orders_by_channel, Q.ORDERS_BY_CHANNEL_SQL),
    (R.orders_by_payment_type, Q.ORDERS_BY_PAYMENT_TYPE_SQL),
    (R.sales_by_gender, Q.SALES_BY_GENDER_SQL),
    (R.kpi_totals, Q.KPI_TOTALS_SQL),
    (R.customer_averages, Q.CUSTOMER_AVERAGES_SQL),
    (R.one_time_vs_repeat, Q.ONE_TIME_VS_REPEAT_SQL),
    (R.margin_extremes, Q.MARGIN_EXTREMES_SQL),
    (R.top10_expensive, Q.TOP10_EXPENSIVE_SQL),
    (R.store_ranking, Q.STORE_RANKING_SQL),
    (R.rfm_segments, Q.RFM_SEGMENTS_SQL),
    (R.revenue_quartiles, Q.REVENUE_QUARTILES_SQL),
    (R.new_vs_existing_revenue, Q.NEW_VS_EXISTING_REVENUE_SQL),
    (R.all_channel_customers, Q.ALL_CHANNEL_CUSTOMERS_SQL),
    (R.discount_seekers, Q.DISCOUNT_SEEKERS_SQL),
    (R.single_vs_multi_category, Q.SINGLE_VS_MULTI_CATEGORY_SQL),
    (R.top_pairs, Q.TOP10_PAIRS_SQL),
    (R.category_share, Q.CATEGORY_SHARE_SQL),
    (R.category_penetration, Q.CATEGORY_PENETRATION_SQL),
    (R.first_purchase_category, Q.FIRST_PURCHASE_CATEGORY_SQL),
    (R.cohort_first_return, Q.COHORT_FIRST_RETURN_SQL),
    (R.sales_by_period, Q.SALES_BY_PERIOD_SQL),
    (R.rating_by_store, Q.RATING_BY_STORE_SQL),
    (R.rating_by_category, Q.RATING_BY_CATEGORY_SQL),
    (R.score_distribution, Q.SCORE_DISTRIBUTION_SQL),
    (R.categories_per_bill_region, Q.CATEGORIES_PER_BILL_REGION_SQL),
    (R.payment_mismatch, Q.PAYMENT_MISMATCH_SQL),
    (R.order_conflicts, Q.ORDER_CONFLICTS_SQL),
    (R.key_checks, Q.KEY_CHECKS_SQL),
    (R.geo_counts, Q.GEO_COUNTS_SQL),
    (R.clean_orders, Q.CLEAN_ORDERS_SQL),
    (R.joined_lines, Q.JOINED_LINES_SQL),
    (R.total_payment, Q.TOTAL_PAYMENT_SQL),
    (R.profit_pct, Q.PROFIT_PCT_SQL),
    (R.avg_categories_per_order, Q.AVG_CATEGORIES_PER_ORDER_SQL),
    (R.sales_by_store_month, Q.SALES_BY_STORE_MONTH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(fn(spark, base)), duck_rows(base, sql))


@pytest.mark.parametrize("probe", [1, 3, 50])
def test_top_pairs_brute_force(spark, scratch, probe):
    import itertools
    import random
    from collections import Counter

    # Made-up baskets: frequent products that rarely meet, rare products that often meet.
    rnd = random.Random(probe)
    baskets = []
    for o in range(300):
        items = {f"p{rnd.randint(0, 3)}"} if o % 2 else {f"q{rnd.randint(0, 40)}" for _ in range(rnd.randint(1, 5))}
        if o % 7 == 0:
            items |= {"r1", "r2"}
        baskets.append((f"o{o:04d}", sorted(items)))
    rows = [(None, oid, pid) for oid, items in baskets for pid in items for _ in range(rnd.randint(1, 2))]
    spark.createDataFrame(rows, "customer_id string, order_id string, product_id string") \
        .write.mode("overwrite").parquet(f"{scratch}/order_lines.parquet")
    counts = Counter(pair for _, items in baskets for pair in itertools.combinations(sorted(set(items)), 2))
    want = sorted(((a, b, n) for (a, b), n in counts.items()), key=lambda x: (-x[2], x[0], x[1]))[:10]
    got = [tuple(r) for r in R.top_pairs(spark, scratch, k=10, probe_products=probe).collect()]
    assert got == want


def test_pair_counts_with_large_orders_split(spark):
    import itertools
    from collections import Counter

    # Made-up baskets: one order far larger than a bucket, one with a single product, and
    # small ones that share products with the large one.
    baskets = {"big": [f"p{i:02d}" for i in range(40)], "one": ["p00"],
               "s1": ["p01", "p02", "p03"], "s2": ["p02", "p03"], "s3": ["p39", "p00", "x"]}
    rows = [(o, p) for o, items in baskets.items() for p in items] + [("s2", "p02")]
    df = spark.createDataFrame(rows, "order_id string, product_id string").distinct()
    want = Counter(pair for items in baskets.values() for pair in itertools.combinations(sorted(set(items)), 2))
    for bucket in (3, 1000):
        got = {(r["product_a"], r["product_b"]): r["orders"]
               for r in R.pairs_among(df, bucket_products=bucket).collect()}
        assert got == dict(want)


def test_cleaning_shuffles_lines_twice_and_counts_each_reason(spark, scratch):
    """Four orders: a right one, one with two stores and two prices, one paid short, and one never paid."""
    rows = [("o1", "p", "S1", 10), ("o1", "p", "S1", 10), ("o2", "p", "S1", 10), ("o2", "p", "S2", 12), ("o3", "p", "S1", 10), ("o4", "q", "S1", 10)]
    lines = spark.createDataFrame(rows, "order_id string, product_id string, delivered_store_id string, mrp int").selectExpr(
        "order_id", "product_id", "'c' AS customer_id", "'Online' AS channel", "delivered_store_id", "TIMESTAMP '2022-01-01' AS bill_ts",
        "CAST(5 AS decimal(12,2)) AS cost_per_unit", "CAST(mrp AS decimal(12,2)) AS mrp", "CAST(0 AS decimal(12,2)) AS discount")
    lines.write.parquet(f"{scratch}/order_lines.parquet")
    paid = spark.createDataFrame([("o1", 20), ("o2", 22), ("o3", 7)], "order_id string, paid int")
    paid.selectExpr("order_id", "'card' AS payment_type", "CAST(paid AS decimal(12,2)) AS payment_value").write.parquet(f"{scratch}/order_payments.parquet")
    frames = R.clean_orders_frames(spark, scratch)
    assert [(r.order_id, r.quantity) for r in frames["lines"].collect()] == [("o1", 2)]
    assert {(r.reason, r.orders) for r in frames["dropped"].collect()} == {("store", 1), ("price", 1), ("payment_mismatch", 2)}
    plan = R.clean_orders(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 4  # two of lines, two of payments
