"""Reference SQL (DuckDB dialect) for the profiling jobs, over views named after the tables."""

from tallyspark.plans.workforce_sql import FINAL_DATA_SQL

# Columns of the profiled tables, in table order.
TABLE_COLUMNS = {
    "order_lines": ["customer_id", "order_id", "product_id", "channel", "delivered_store_id", "bill_ts", "quantity",
                    "cost_per_unit", "mrp", "discount", "total_amount", "loaded_at"],
    "order_payments": ["order_id", "payment_seq", "payment_type", "payment_value"],
    "order_reviews": ["order_id", "satisfaction_score", "review_ts"],
    "shoppers": ["custid", "customer_city", "customer_state", "gender"],
    "product_info": ["product_id", "category"],
    "store_info": ["store_id", "seller_city", "seller_state", "region"],
    "employees": ["emp_no", "emp_title_id", "birth_date", "first_name", "last_name", "sex", "hire_date", "no_of_projects",
                  "last_performance_rating", "left", "last_date", "salary"],
    "dept_emp": ["emp_no", "dept_no"],
    "hr_codes": ["code", "label", "kind"],
    "card_holders": ["customer_no", "customer", "age", "city", "product", "credit_limit"],
    "card_ledger": ["kind", "sl_no", "customer", "month", "spend_type", "amount"],
    "product_pages": ["page_id", "url", "fetched_at", "html"],
}

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM {t} WHERE \"{c}\" IS NULL) AS nulls"
    for t, cols in TABLE_COLUMNS.items() for c in cols)

DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT \"{cols[0]}\" FROM {t})) AS repeated_keys"
    for t, cols in TABLE_COLUMNS.items())

CARD_DESCRIBE_SQL = """
WITH v AS (SELECT kind AS measure, amount::DOUBLE AS value FROM card_ledger WHERE kind IN ('spend', 'repayment')
           UNION ALL SELECT 'age', age::DOUBLE FROM card_holders
           UNION ALL SELECT 'credit_limit', credit_limit::DOUBLE FROM card_holders)
SELECT measure, count(value) AS count, avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM v WHERE value IS NOT NULL GROUP BY 1
"""

_BIN = " + ".join(["1"] + [f"(v >= lo + {k}.0 * ((hi - lo) / 10.0))::INTEGER" for k in range(1, 10)])

DENSITY_BY_LABEL_SQL = f"""
WITH f AS ({FINAL_DATA_SQL}),
     l AS (SELECT "left", 'age' AS column_name, age::DOUBLE AS v FROM f
           UNION ALL SELECT "left", 'tenure', tenure::DOUBLE FROM f
           UNION ALL SELECT "left", 'salary', salary::DOUBLE FROM f
           UNION ALL SELECT "left", 'no_of_projects', no_of_projects::DOUBLE FROM f),
     r AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM l WHERE v IS NOT NULL GROUP BY 1 HAVING min(v) < max(v)),
     c AS (SELECT "left", count(*) AS class_rows FROM f GROUP BY 1),
     t AS (SELECT l.column_name, l."left", {_BIN} AS bin FROM l JOIN r USING (column_name) WHERE v IS NOT NULL),
     n AS (SELECT column_name, "left", bin, count(*) AS n FROM t GROUP BY 1, 2, 3),
     g AS (SELECT r.*, c."left", c.class_rows, CAST(b.range AS INTEGER) AS bin FROM r, c, range(1, 11) b)
SELECT g.column_name, g."left", g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 10.0) AS lo, g.lo + g.bin * ((g.hi - g.lo) / 10.0) AS hi,
       coalesce(n.n, 0) / (g.class_rows * ((g.hi - g.lo) / 10.0)) AS density
FROM g LEFT JOIN n ON g.column_name = n.column_name AND g."left" = n."left" AND g.bin = n.bin
"""

# DuckDB's type names in lower case, as the profile spells them.
TABLE_INFO_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {k + 1} AS position, '{c}' AS column_name,
        coalesce((SELECT replace(replace(replace(lower(typeof("{c}")), 'varchar', 'string'), 'integer', 'int'), ' with time zone', '') FROM {t} LIMIT 1), '') AS data_type,
        (SELECT count("{c}") FROM {t}) AS non_null"""
    for t, cols in TABLE_COLUMNS.items() for k, c in enumerate(cols))
