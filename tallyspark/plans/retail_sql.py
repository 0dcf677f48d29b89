"""Reference SQL (DuckDB dialect) for the retail reports, over views named after the tables.

Each constant states independently what the matching function in :mod:`tallyspark.plans.retail`
returns; the test-suite runs both and compares the rows.
"""

_UNITS = "(SELECT *, mrp - discount AS sales, cost_per_unit AS cost, mrp - discount - cost_per_unit AS profit FROM order_lines)"
_CATS = "(SELECT product_id, CASE WHEN category = '#N/A' THEN 'Not Available' ELSE category END AS category FROM product_info)"
_STORES = """(SELECT store_id, arg_min(seller_city, (seller_city, seller_state, region)) AS seller_city,
                     arg_min(seller_state, (seller_city, seller_state, region)) AS seller_state,
                     arg_min(region, (seller_city, seller_state, region)) AS region
              FROM store_info GROUP BY store_id)"""
_SCORED = """(SELECT order_id, satisfaction_score FROM (
                SELECT order_id, satisfaction_score, row_number() OVER (PARTITION BY order_id
                       ORDER BY review_ts, satisfaction_score NULLS LAST) AS rn FROM order_reviews) WHERE rn = 1
              AND satisfaction_score IS NOT NULL)"""
_LINES = """(SELECT order_id, product_id, customer_id, channel, delivered_store_id, bill_ts, cost_per_unit, mrp, discount,
                    count(*) AS quantity FROM order_lines
             GROUP BY order_id, product_id, customer_id, channel, delivered_store_id, bill_ts, cost_per_unit, mrp, discount)"""

ORDERS_BY_CITY_SQL = """
SELECT lower(trim(s.customer_city)) AS customer_city, count(DISTINCT o.order_id) AS orders
FROM order_lines o JOIN shoppers s ON o.customer_id = s.custid
GROUP BY 1
"""

ORDERS_BY_CHANNEL_SQL = f"""
SELECT lower(trim(channel)) AS channel, count(DISTINCT order_id) AS orders, CAST(sum(sales) AS DECIMAL(38,2)) AS sales
FROM {_UNITS} GROUP BY 1
"""

ORDERS_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, count(DISTINCT order_id) AS orders, CAST(sum(payment_value) AS DECIMAL(38,2)) AS paid
FROM order_payments GROUP BY 1
"""

SALES_BY_GENDER_SQL = f"""
SELECT upper(trim(s.gender)) AS gender, count(DISTINCT u.order_id) AS orders, CAST(sum(u.sales) AS DECIMAL(38,2)) AS sales
FROM {_UNITS} u JOIN shoppers s ON u.customer_id = s.custid GROUP BY 1
"""

KPI_TOTALS_SQL = f"""
SELECT CAST(sum(sales) AS DECIMAL(38,2)) AS sales, CAST(sum(discount) AS DECIMAL(38,2)) AS discount,
       CAST(sum(cost) AS DECIMAL(38,2)) AS cost, CAST(sum(profit) AS DECIMAL(38,2)) AS profit, count(*) AS units,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products,
       (SELECT count(DISTINCT category) FROM product_info WHERE product_id IN (SELECT product_id FROM order_lines)) AS categories,
       count(DISTINCT delivered_store_id) AS stores, count(DISTINCT lower(trim(channel))) AS channels,
       (SELECT count(DISTINCT payment_type) FROM order_payments) AS payment_types
FROM {_UNITS}
"""

CUSTOMER_AVERAGES_SQL = f"""
WITH o AS (SELECT order_id, sum(sales) s, sum(discount) d FROM {_UNITS} GROUP BY 1),
     c AS (SELECT customer_id, sum(sales) s, sum(discount) d, sum(profit) p, count(*) n FROM {_UNITS}
           WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT (SELECT avg(s) FROM o)::DOUBLE AS avg_order_value, (SELECT avg(d) FROM o)::DOUBLE AS avg_discount_per_order,
       (SELECT avg(s) FROM c)::DOUBLE AS avg_sales_per_customer, (SELECT avg(d) FROM c)::DOUBLE AS avg_discount_per_customer,
       (SELECT avg(p) FROM c)::DOUBLE AS avg_profit_per_customer, (SELECT avg(n) FROM c)::DOUBLE AS avg_rows_per_customer,
       ((SELECT count(*) FROM order_lines) / (SELECT count(*) FROM o))::DOUBLE AS avg_units_per_order
"""

ONE_TIME_VS_REPEAT_SQL = """
WITH c AS (SELECT customer_id, count(DISTINCT order_id) n FROM order_lines WHERE customer_id IS NOT NULL GROUP BY 1),
     t AS (SELECT CASE WHEN n = 1 THEN 'One-time' ELSE 'Repeat' END AS customer_type, count(*) AS customers FROM c GROUP BY 1)
SELECT customer_type, customers,
       CAST(round(CAST(customers AS DECIMAL(20,0)) * 100 / CAST(sum(customers) OVER () AS DECIMAL(20,0)), 3) AS DECIMAL(6,3)) AS share_pct
FROM t
"""

MARGIN_EXTREMES_SQL = """
WITH m AS (SELECT order_id, product_id, CAST(mrp - discount - cost_per_unit AS DECIMAL(14,2)) AS margin FROM order_lines)
(SELECT 'top' AS kind, product_id, order_id, margin FROM m ORDER BY margin DESC, order_id, product_id LIMIT 1)
UNION ALL
(SELECT 'bottom', product_id, order_id, margin FROM m ORDER BY margin, order_id, product_id LIMIT 1)
UNION ALL
SELECT DISTINCT 'zero', product_id, NULL, CAST(0 AS DECIMAL(14,2)) FROM m WHERE margin = 0
"""

TOP10_EXPENSIVE_SQL = f"""
WITH p AS (SELECT product_id, max(mrp) AS max_mrp, sum(sales) AS sales FROM {_UNITS} GROUP BY 1)
SELECT product_id, max_mrp, CAST(sales AS DECIMAL(38,2)) AS sales,
       100.0 * sales::DOUBLE / (SELECT sum(sales) FROM {_UNITS})::DOUBLE AS share_pct
FROM p ORDER BY max_mrp DESC, product_id LIMIT 10
"""

STORE_RANKING_SQL = f"""
WITH s AS (SELECT delivered_store_id, CAST(sum(sales) AS DECIMAL(38,2)) AS sales FROM {_UNITS} GROUP BY 1)
(SELECT 'top' AS rank_side, CAST(row_number() OVER (ORDER BY sales DESC, delivered_store_id) AS INTEGER) AS rank,
        delivered_store_id, sales FROM s ORDER BY sales DESC, delivered_store_id LIMIT 10)
UNION ALL
(SELECT 'bottom', CAST(row_number() OVER (ORDER BY sales, delivered_store_id) AS INTEGER), delivered_store_id, sales
 FROM s ORDER BY sales, delivered_store_id LIMIT 10)
"""

RFM_SEGMENTS_SQL = f"""
WITH c AS (SELECT customer_id, max(bill_ts) AS last_ts, count(DISTINCT order_id) AS frequency,
                  CAST(sum(sales) AS DECIMAL(38,2)) AS monetary
           FROM {_UNITS} WHERE customer_id IS NOT NULL GROUP BY 1),
     r AS (SELECT customer_id, CAST(date_diff('day', CAST(last_ts AS DATE), (SELECT CAST(max(bill_ts) AS DATE) FROM order_lines)) AS INTEGER) AS recency,
                  frequency, monetary FROM c),
     t AS (SELECT *, CAST(ntile(4) OVER (ORDER BY recency, customer_id) AS INTEGER) AS r_tile,
                  CAST(ntile(4) OVER (ORDER BY frequency DESC, customer_id) AS INTEGER) AS f_tile,
                  CAST(ntile(4) OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS m_tile FROM r)
SELECT customer_id, recency, frequency, monetary, r_tile, f_tile, m_tile, r_tile + f_tile + m_tile AS score,
       CASE WHEN r_tile + f_tile + m_tile > 10 THEN 'Premium' WHEN r_tile + f_tile + m_tile > 8 THEN 'Gold'
            WHEN r_tile + f_tile + m_tile > 4 THEN 'Silver' ELSE 'Bronze' END AS category
FROM t
"""

REVENUE_QUARTILES_SQL = f"""
WITH c AS (SELECT customer_id, CAST(sum(sales) AS DECIMAL(38,2)) AS sales FROM {_UNITS} WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, sales, CAST(ntile(4) OVER (ORDER BY sales DESC, customer_id) AS INTEGER) AS tile FROM c
"""

NEW_VS_EXISTING_REVENUE_SQL = f"""
WITH u AS (SELECT * FROM {_UNITS} WHERE customer_id IS NOT NULL),
     f AS (SELECT customer_id, min(bill_ts) AS first_ts FROM u GROUP BY 1),
     x AS (SELECT u.*, (year(u.bill_ts) = year(f.first_ts) AND month(u.bill_ts) = month(f.first_ts)) AS is_new
           FROM u JOIN f USING (customer_id))
SELECT CAST(year(bill_ts) AS INTEGER) AS year, CAST(month(bill_ts) AS INTEGER) AS month,
       count(DISTINCT CASE WHEN is_new THEN customer_id END) AS new_customers,
       CAST(coalesce(sum(CASE WHEN is_new THEN sales END), 0) AS DECIMAL(38,2)) AS new_sales,
       CAST(coalesce(sum(CASE WHEN NOT is_new THEN sales END), 0) AS DECIMAL(38,2)) AS existing_sales
FROM x GROUP BY 1, 2
"""

ALL_CHANNEL_CUSTOMERS_SQL = f"""
SELECT customer_id, CAST(sum(sales) AS DECIMAL(38,2)) AS sales FROM {_UNITS}
WHERE customer_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT lower(trim(channel))) = (SELECT count(DISTINCT lower(trim(channel))) FROM order_lines)
"""

DISCOUNT_SEEKERS_SQL = f"""
WITH u AS (SELECT * FROM {_UNITS} WHERE customer_id IS NOT NULL),
     c AS (SELECT customer_id, CASE WHEN bool_and(discount > 0) THEN 'Discount Seeker' ELSE 'Non-Discount Seeker' END AS category
           FROM u GROUP BY 1)
SELECT category, count(DISTINCT customer_id) AS customers, CAST(sum(sales) AS DECIMAL(38,2)) AS sales,
       count(DISTINCT order_id) AS orders, (sum(sales) / count(*))::DOUBLE AS avg_row_value
FROM u JOIN c USING (customer_id) GROUP BY 1
"""

SINGLE_VS_MULTI_CATEGORY_SQL = f"""
WITH u AS (SELECT u.*, c.category FROM {_UNITS} u JOIN {_CATS} c USING (product_id) WHERE customer_id IS NOT NULL),
     k AS (SELECT customer_id, CASE WHEN count(DISTINCT category) = 1 THEN 'single_cat_cust' ELSE 'multiple_cat_cust' END AS customer_type
           FROM u GROUP BY 1)
SELECT customer_type, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       CAST(sum(sales) AS DECIMAL(38,2)) AS sales
FROM u JOIN k USING (customer_id) GROUP BY 1
"""

TOP10_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT order_id, product_id FROM order_lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 ORDER BY orders DESC, product_a, product_b LIMIT 10
"""

CATEGORY_SHARE_SQL = f"""
WITH p AS (SELECT category, sum(sales) AS sales, sum(profit) AS profit FROM {_UNITS} JOIN {_CATS} USING (product_id) GROUP BY 1)
SELECT category, CAST(sales AS DECIMAL(38,2)) AS sales, CAST(profit AS DECIMAL(38,2)) AS profit,
       100.0 * sales::DOUBLE / (sum(sales) OVER ())::DOUBLE AS share_pct,
       CAST(row_number() OVER (ORDER BY sales DESC, category) AS INTEGER) AS rank
FROM p
"""

CATEGORY_PENETRATION_SQL = f"""
WITH j AS (SELECT CAST(year(bill_ts) AS INTEGER) AS year, CAST(month(bill_ts) AS INTEGER) AS month, order_id, category
           FROM order_lines JOIN {_CATS} USING (product_id)),
     m AS (SELECT year, month, count(DISTINCT order_id) AS n FROM j GROUP BY 1, 2)
SELECT year, month, category, count(DISTINCT order_id) AS orders, 100.0 * count(DISTINCT order_id) / any_value(m.n) AS pct
FROM j JOIN m USING (year, month) GROUP BY 1, 2, 3
"""

FIRST_PURCHASE_CATEGORY_SQL = f"""
WITH f AS (SELECT DISTINCT arg_min(order_id, (bill_ts, order_id)) AS order_id FROM order_lines
           WHERE customer_id IS NOT NULL GROUP BY customer_id),
     oc AS (SELECT DISTINCT order_id, category FROM order_lines JOIN {_CATS} USING (product_id)),
     p AS (SELECT category, count(*) AS first_orders FROM oc WHERE order_id IN (SELECT order_id FROM f) GROUP BY 1)
SELECT category, first_orders, CAST(row_number() OVER (ORDER BY first_orders DESC, category) AS INTEGER) AS rank FROM p
"""

COHORT_FIRST_RETURN_SQL = """
WITH u AS (SELECT customer_id, order_id, year(bill_ts) * 12 + month(bill_ts) - 1 AS m FROM order_lines WHERE customer_id IS NOT NULL),
     c AS (SELECT customer_id, min(m) AS cohort, count(DISTINCT order_id) AS n FROM u GROUP BY 1),
     r AS (SELECT c.customer_id, c.cohort, CASE WHEN c.n > 1 THEN min(u.m - c.cohort) FILTER (WHERE u.m > c.cohort) END AS ret
           FROM c JOIN u USING (customer_id) GROUP BY c.customer_id, c.cohort, c.n)
SELECT CAST(cohort // 12 AS INTEGER) AS cohort_year, CAST(cohort % 12 + 1 AS INTEGER) AS cohort_month,
       count(*) AS cohort_customers,
       count(*) FILTER (WHERE ret = 1) AS month_1, count(*) FILTER (WHERE ret = 2) AS month_2,
       count(*) FILTER (WHERE ret = 3) AS month_3, count(*) FILTER (WHERE ret = 4) AS month_4,
       count(*) FILTER (WHERE ret = 5) AS month_5, count(*) FILTER (WHERE ret = 6) AS month_6,
       count(*) FILTER (WHERE ret = 7) AS month_7, count(*) FILTER (WHERE ret = 8) AS month_8,
       count(*) FILTER (WHERE ret = 9) AS month_9, count(*) FILTER (WHERE ret = 10) AS month_10,
       count(*) FILTER (WHERE ret = 11) AS month_11, count(*) FILTER (WHERE ret = 12) AS month_12
FROM r GROUP BY cohort
"""

SALES_BY_PERIOD_SQL = f"""
SELECT 'month' AS kind, CAST(year(bill_ts) AS INTEGER) AS year, CAST(month(bill_ts) AS INTEGER) AS period, NULL AS label,
       CAST(sum(sales) AS DECIMAL(38,2)) AS sales, count(DISTINCT order_id) AS orders FROM {_UNITS} GROUP BY 2, 3
UNION ALL
SELECT 'weekday', NULL, CAST(dayofweek(bill_ts) + 1 AS INTEGER), dayname(bill_ts),
       CAST(sum(sales) AS DECIMAL(38,2)), count(DISTINCT order_id) FROM {_UNITS} GROUP BY 3, 4
UNION ALL
SELECT 'week', CAST(year(bill_ts) AS INTEGER),
       CAST(floor((dayofyear(bill_ts) + dayofweek(date_trunc('year', bill_ts)) + 1 - 2) / 7) + 1 AS INTEGER),
       NULL, CAST(sum(sales) AS DECIMAL(38,2)), count(DISTINCT order_id) FROM {_UNITS} GROUP BY 2, 3
"""

RATING_BY_STORE_SQL = f"""
WITH os AS (SELECT DISTINCT order_id, delivered_store_id FROM order_lines),
     p AS (SELECT delivered_store_id, count(*) AS orders, avg(satisfaction_score)::DOUBLE AS avg_score
           FROM os JOIN {_SCORED} USING (order_id) GROUP BY 1)
SELECT s.store_id, s.seller_city, s.region, p.orders, p.avg_score FROM p JOIN {_STORES} s ON p.delivered_store_id = s.store_id
"""

RATING_BY_CATEGORY_SQL = f"""
WITH oc AS (SELECT DISTINCT order_id, category FROM order_lines JOIN {_CATS} USING (product_id)),
     f AS (SELECT order_id, min(bill_ts) AS t FROM order_lines GROUP BY 1)
SELECT 'category' AS kind, category, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month, count(*) AS orders,
       avg(satisfaction_score)::DOUBLE AS avg_score FROM oc JOIN {_SCORED} USING (order_id) GROUP BY category
UNION ALL
SELECT 'month', NULL, CAST(year(t) AS INTEGER), CAST(month(t) AS INTEGER), count(*), avg(satisfaction_score)::DOUBLE
FROM f JOIN {_SCORED} USING (order_id) GROUP BY 3, 4
"""

SCORE_DISTRIBUTION_SQL = f"""
SELECT satisfaction_score AS score, count(*) AS orders, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       (sum(satisfaction_score * count(*)) OVER () / sum(count(*)) OVER ())::DOUBLE AS mean_score
FROM {_SCORED} GROUP BY 1
"""

CATEGORIES_PER_BILL_REGION_SQL = f"""
SELECT CAST(year(l.bill_ts) AS INTEGER) AS year, CAST(month(l.bill_ts) AS INTEGER) AS month, s.region,
       count(*) AS lines, count(DISTINCT l.order_id) AS orders, (count(*) / count(DISTINCT l.order_id))::DOUBLE AS per_order
FROM {_LINES} l JOIN {_CATS} c USING (product_id) JOIN {_STORES} s ON l.delivered_store_id = s.store_id
GROUP BY 1, 2, 3
"""

PAYMENT_MISMATCH_SQL = f"""
WITH t AS (SELECT order_id, CAST(sum(sales) AS DECIMAL(38,2)) AS line_total FROM {_UNITS} GROUP BY 1),
     p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38,2)) AS paid FROM order_payments GROUP BY 1),
     j AS (SELECT t.order_id, t.line_total, coalesce(p.paid, 0) AS paid FROM t LEFT JOIN p USING (order_id))
SELECT order_id, line_total, CAST(paid AS DECIMAL(38,2)) AS paid, CAST(paid - line_total AS DECIMAL(38,2)) AS diff
FROM j WHERE round(line_total, 0) <> round(paid, 0)
"""

ORDER_CONFLICTS_SQL = """
WITH o AS (SELECT order_id, count(*) AS rows, count(DISTINCT delivered_store_id) > 1 AS store,
                  count(DISTINCT customer_id) > 1 AS customer, count(DISTINCT bill_ts) > 1 AS bill_ts
           FROM order_lines GROUP BY 1),
     p AS (SELECT DISTINCT order_id FROM order_lines GROUP BY order_id, product_id
           HAVING count(DISTINCT cost_per_unit) > 1 OR count(DISTINCT mrp) > 1 OR count(DISTINCT discount) > 1)
SELECT order_id, 'store' AS reason, rows FROM o WHERE store
UNION ALL SELECT order_id, 'customer', rows FROM o WHERE customer
UNION ALL SELECT order_id, 'bill_ts', rows FROM o WHERE bill_ts
UNION ALL SELECT order_id, 'price', rows FROM o WHERE order_id IN (SELECT order_id FROM p)
"""

KEY_CHECKS_SQL = """
SELECT 'line_orders' AS measure, count(DISTINCT order_id) AS value FROM order_lines
UNION ALL SELECT 'payment_orders', count(DISTINCT order_id) FROM order_payments
UNION ALL SELECT 'payments_only', count(DISTINCT order_id) FROM order_payments
          WHERE order_id NOT IN (SELECT order_id FROM order_lines)
UNION ALL SELECT 'lines_only', count(DISTINCT order_id) FROM order_lines
          WHERE order_id NOT IN (SELECT order_id FROM order_payments)
"""

GEO_COUNTS_SQL = """
SELECT 'customers' AS kind, lower(trim(customer_state)) AS state, count(DISTINCT custid) AS count FROM shoppers GROUP BY 2
UNION ALL
SELECT 'stores', lower(trim(seller_state)), count(DISTINCT store_id) FROM store_info GROUP BY 2
"""

CLEAN_ORDERS_SQL = f"""
WITH bad AS (
    SELECT order_id FROM order_lines GROUP BY order_id
    HAVING count(DISTINCT delivered_store_id) > 1 OR count(DISTINCT customer_id) > 1 OR count(DISTINCT bill_ts) > 1
    UNION
    SELECT order_id FROM order_lines GROUP BY order_id, product_id
    HAVING count(DISTINCT cost_per_unit) > 1 OR count(DISTINCT mrp) > 1 OR count(DISTINCT discount) > 1),
 l AS (SELECT *, CAST((mrp - discount) * quantity AS DECIMAL(30,15)) AS total_amounts FROM {_LINES}
       WHERE order_id NOT IN (SELECT order_id FROM bad)),
 t AS (SELECT order_id, sum(total_amounts) AS line_total FROM l GROUP BY 1),
 p AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY 1),
 good AS (SELECT t.order_id FROM t LEFT JOIN p USING (order_id) WHERE round(t.line_total, 0) = round(coalesce(p.paid, 0), 0))
SELECT order_id, product_id, customer_id, channel, delivered_store_id, bill_ts, cost_per_unit, mrp, discount,
       quantity, total_amounts
FROM l WHERE order_id IN (SELECT order_id FROM good)
"""

JOINED_LINES_SQL = f"""
WITH r AS (SELECT order_id, satisfaction_score FROM (
             SELECT order_id, satisfaction_score, row_number() OVER (PARTITION BY order_id
                    ORDER BY review_ts, satisfaction_score NULLS LAST) AS rn FROM order_reviews) WHERE rn = 1),
     p AS (SELECT order_id, payment_type, CAST(sum(payment_value) AS DECIMAL(38,2)) AS payment_value
           FROM order_payments GROUP BY 1, 2)
SELECT l.order_id, l.product_id, l.customer_id, l.channel, l.delivered_store_id, l.bill_ts, l.cost_per_unit, l.mrp,
       l.discount, l.quantity, CAST((l.mrp - l.discount) * l.quantity AS DECIMAL(30,15)) AS total_amounts,
       sh.customer_city, sh.customer_state, sh.gender, c.category, s.seller_city, s.seller_state, s.region,
       p.payment_type, p.payment_value, r.satisfaction_score
FROM {_LINES} l JOIN shoppers sh ON l.customer_id = sh.custid JOIN {_CATS} c USING (product_id)
JOIN {_STORES} s ON l.delivered_store_id = s.store_id JOIN p ON p.order_id = l.order_id JOIN r ON r.order_id = l.order_id
"""

TOTAL_PAYMENT_SQL = f"""
SELECT CAST(sum(payment_value) AS DECIMAL(38,2)) AS paid FROM order_payments
WHERE order_id IN (SELECT order_id FROM ({CLEAN_ORDERS_SQL}))
"""

PROFIT_PCT_SQL = f"""
SELECT 100.0 * (sum(total_amounts) - sum(cost_per_unit))::DOUBLE / sum(total_amounts)::DOUBLE AS profit_pct FROM ({CLEAN_ORDERS_SQL})
"""

AVG_CATEGORIES_PER_ORDER_SQL = f"""
SELECT avg(n)::DOUBLE AS avg_categories_per_order, count(*) AS orders FROM (
    SELECT l.order_id, count(DISTINCT c.category) AS n FROM ({CLEAN_ORDERS_SQL}) l JOIN {_CATS} c USING (product_id)
    GROUP BY l.order_id)
"""

SALES_BY_STORE_MONTH_SQL = f"""
SELECT delivered_store_id AS store_id, CAST(year(bill_ts) AS INTEGER) AS year, CAST(month(bill_ts) AS INTEGER) AS month,
       CAST(sum(sales) AS DECIMAL(38,2)) AS sales, CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
       count(DISTINCT order_id) AS orders, count(*) AS units
FROM {_UNITS} WHERE bill_ts IS NOT NULL GROUP BY 1, 2, 3
"""

STORE_CATEGORY_SALES_SQL = f"""
WITH p AS (SELECT delivered_store_id, category, count(DISTINCT order_id) AS orders, count(*) AS units, sum(sales) AS sales, sum(profit) AS profit
           FROM {_UNITS} JOIN {_CATS} USING (product_id) GROUP BY 1, 2)
SELECT delivered_store_id, category, orders, units, sales, profit,
       100.0 * sales::DOUBLE / nullif(sum(sales) OVER (PARTITION BY delivered_store_id), 0)::DOUBLE AS store_pct,
       100.0 * (sum(sales) OVER (PARTITION BY category))::DOUBLE / nullif(sum(sales) OVER (), 0)::DOUBLE AS chain_pct,
       CAST(row_number() OVER (PARTITION BY delivered_store_id ORDER BY sales DESC, category) AS INTEGER) AS rank
FROM p
"""

CROSS_SELL_OFFERS_SQL = f"""
WITH op AS (SELECT DISTINCT order_id, product_id FROM order_lines),
     pairs AS (SELECT a.product_id AS own, b.product_id AS product_id, count(*) AS orders
               FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
     owned AS (SELECT DISTINCT customer_id, product_id FROM order_lines WHERE customer_id IS NOT NULL),
     best AS (SELECT o.customer_id, p.product_id, p.own, p.orders FROM owned o JOIN pairs p ON o.product_id = p.own
              WHERE (o.customer_id, p.product_id) NOT IN (SELECT (customer_id, product_id) FROM owned)
              QUALIFY row_number() OVER (PARTITION BY o.customer_id, p.product_id ORDER BY p.orders DESC, p.own) = 1),
     top AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY orders DESC, product_id) AS INTEGER) AS rank FROM best)
SELECT customer_id, rank, top.product_id, c.category, own AS because_product_id, orders AS orders_together
FROM top LEFT JOIN {_CATS} c ON top.product_id = c.product_id WHERE rank <= 5
"""

CUSTOMER_PROFILE_SQL = f"""
WITH l AS (SELECT x.*, c.category FROM ({CLEAN_ORDERS_SQL}) x LEFT JOIN {_CATS} c ON x.product_id = c.product_id WHERE customer_id IS NOT NULL),
     r AS (SELECT order_id, satisfaction_score FROM order_reviews
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_ts, satisfaction_score NULLS LAST) = 1),
     s AS (SELECT customer_id, avg(satisfaction_score)::DOUBLE AS avg_score
           FROM (SELECT DISTINCT customer_id, order_id FROM l) JOIN r USING (order_id) GROUP BY 1),
     t AS (SELECT customer_id, category FROM l WHERE category IS NOT NULL GROUP BY 1, 2
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, category) = 1),
     b AS (SELECT customer_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(total_amounts) AS sales,
                  sum(total_amounts) - sum(cost_per_unit * quantity) AS profit, min(bill_ts) AS first_purchase, max(bill_ts) AS last_purchase,
                  count(DISTINCT lower(trim(channel))) AS channels FROM l GROUP BY 1)
SELECT custid, upper(trim(gender)) AS gender, customer_state, coalesce(orders, 0) AS orders, coalesce(units, 0) AS units,
       coalesce(sales, 0) AS sales, coalesce(profit, 0) AS profit, first_purchase, last_purchase, coalesce(channels, 0) AS channels,
       t.category AS top_category, avg_score
FROM shoppers LEFT JOIN b ON custid = b.customer_id LEFT JOIN t ON custid = t.customer_id LEFT JOIN s ON custid = s.customer_id
"""

UNIQUE_UNITS_SQL = """
SELECT * FROM order_lines
QUALIFY coalesce(loaded_at - lag(loaded_at) OVER (PARTITION BY customer_id, order_id, product_id, channel, delivered_store_id, bill_ts, quantity, cost_per_unit, mrp,
                                                               discount, total_amount ORDER BY loaded_at) > INTERVAL 60 SECOND, true)
"""
