"""Reference SQL (DuckDB dialect) for the card-portfolio jobs, over views named after the tables."""


def _day(col: str) -> str:
    """`dd-Mon-yy` text -> date in DuckDB, NULL for anything else or an impossible day."""
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}') "
            f"AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr({t}, 4, 3))) > 0 "
            f"THEN CAST(try_strptime(printf('%04d-%02d-%s', "
            f"CASE WHEN CAST(substr({t}, 8, 2) AS INTEGER) > 68 THEN 1900 ELSE 2000 END + CAST(substr({t}, 8, 2) AS INTEGER), "
            f"list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr({t}, 4, 3))), "
            f"substr({t}, 1, 2)), '%Y-%m-%d') AS DATE) END")


CLEAN_JOIN_SQL = f"""
WITH h AS (SELECT customer_no, customer, age, city, CASE WHEN product = 'Platimum' THEN 'Platinum' ELSE product END AS product,
                  credit_limit FROM card_holders),
     s AS (SELECT row_number() OVER (ORDER BY sl_no) AS n, customer, month, spend_type, amount FROM card_ledger WHERE kind = 'spend'),
     r AS (SELECT row_number() OVER (ORDER BY sl_no) AS n, month, amount FROM card_ledger
           WHERE kind = 'repayment' AND customer IS NOT NULL),
     j AS (SELECT s.n AS serial, h.*, s.month AS sm, s.spend_type, s.amount AS sa, r.month AS rm, r.amount AS ra
           FROM h JOIN s ON h.customer = s.customer JOIN r ON s.n = r.n)
SELECT CAST(serial AS BIGINT) AS serial, customer_no, customer,
       CASE WHEN age < 18 THEN (SELECT avg(age) FROM j WHERE age < 18) ELSE age END::DOUBLE AS age,
       city, product, credit_limit, {_day('sm')} AS spend_month, spend_type,
       CAST(CASE WHEN sa > credit_limit THEN credit_limit / 2 ELSE sa END AS DECIMAL(16,2)) AS spend_amount,
       {_day('rm')} AS repay_month,
       CAST(CASE WHEN ra > credit_limit THEN credit_limit ELSE ra END AS DECIMAL(16,2)) AS repay_amount
FROM j
"""

MONTH_QUARANTINE_SQL = f"""
SELECT kind, sl_no, customer, month, spend_type, amount FROM card_ledger WHERE {_day('month')} IS NULL
"""

_ROWS = f"({CLEAN_JOIN_SQL})"

AVG_MONTHLY_AMOUNTS_SQL = f"""
WITH r AS {_ROWS},
     p AS (SELECT customer, month(spend_month) AS month,
                  CAST(sum(spend_amount) * 100 AS BIGINT) // (count(*) * 100) AS avg_spend,
                  CAST(sum(repay_amount) * 100 AS BIGINT) // (count(*) * 100) AS avg_repayment
           FROM r WHERE spend_month IS NOT NULL GROUP BY 1, 2),
     g AS (SELECT DISTINCT customer, CAST(m.range AS INTEGER) AS month FROM r, range(1, 13) m)
SELECT g.customer, g.month, coalesce(p.avg_spend, 0) AS avg_spend, coalesce(p.avg_repayment, 0) AS avg_repayment
FROM g LEFT JOIN p ON g.customer = p.customer AND g.month = p.month
"""

MONTHLY_PROFIT_SQL = f"""
SELECT CAST(month(spend_month) AS INTEGER) AS month, CAST(trunc(0.029 * sum(repay_amount - spend_amount)) AS BIGINT) AS profit
FROM {_ROWS} WHERE repay_amount - spend_amount > 0 AND spend_month IS NOT NULL GROUP BY 1
"""

TOP_SPEND_TYPES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, spend_type) AS INTEGER) AS rank, spend_type, count(*) AS rows
FROM {_ROWS} WHERE spend_type IS NOT NULL GROUP BY spend_type ORDER BY rows DESC, spend_type LIMIT 5
"""

TOP_SPEND_GROUPS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN age >= 0 AND age < 20 THEN '<20' WHEN age >= 20 AND age < 30 THEN '20-29'
                          WHEN age >= 30 AND age < 40 THEN '30-39' WHEN age >= 40 AND age < 50 THEN '40-49'
                          WHEN age >= 50 AND age < 60 THEN '50-59' WHEN age >= 60 AND age < 70 THEN '60-69'
                          WHEN age >= 70 AND age < 120 THEN '70+' END AS age_group FROM {_ROWS}),
     g AS (SELECT 'city' AS kind, city AS grp, sum(spend_amount) AS spend FROM r GROUP BY 2
           UNION ALL SELECT 'product', product, sum(spend_amount) FROM r GROUP BY 2
           UNION ALL SELECT 'age_group', age_group, sum(spend_amount) FROM r WHERE age_group IS NOT NULL GROUP BY 2)
SELECT kind, grp, CAST(spend AS DECIMAL(38,2)) AS spend FROM (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY spend DESC, grp) AS rn FROM g) WHERE rn = 1
"""

TOP_REPAYERS_SQL = f"""
WITH p AS (SELECT customer, CAST(sum(repay_amount) AS DECIMAL(38,2)) AS repaid FROM {_ROWS} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY repaid DESC, customer) AS INTEGER) AS rank, customer, repaid,
       format('{{:,.0f}}', repaid::DOUBLE) AS amount_text
FROM p ORDER BY repaid DESC, customer LIMIT 10
"""

SPEND_BY_CITY_PRODUCT_YEAR_SQL = f"""
SELECT CAST(year(spend_month) AS INTEGER) AS year, product, city, CAST(sum(spend_amount) AS DECIMAL(38,2)) AS spend
FROM {_ROWS} WHERE spend_month IS NOT NULL GROUP BY 1, 2, 3
"""

SPEND_BY_MONTH_CITY_SQL = f"""
SELECT CAST(month(spend_month) AS INTEGER) AS month, city,
       CASE WHEN month(spend_month) <= 4 THEN 'Jan-Apr' WHEN month(spend_month) <= 8 THEN 'May-Aug' ELSE 'Sep-Dec' END AS band,
       CAST(sum(spend_amount) AS DECIMAL(38,2)) AS spend
FROM {_ROWS} WHERE spend_month IS NOT NULL GROUP BY 1, 2, 3
"""

SPEND_BY_MONTH_PRODUCT_SQL = f"""
SELECT CAST(month(spend_month) AS INTEGER) AS month, product, CAST(sum(spend_amount) AS DECIMAL(38,2)) AS spend, count(*) AS rows
FROM {_ROWS} WHERE spend_month IS NOT NULL GROUP BY 1, 2
"""

TYPE_SPEND_BY_YEAR_SQL = f"""
SELECT CAST(year(spend_month) AS INTEGER) AS year, CAST(sum(spend_amount) AS DECIMAL(38,2)) AS spend
FROM {_ROWS} WHERE spend_type = 'AIR TICKET' AND spend_month IS NOT NULL GROUP BY 1
"""

TOP3_REPAYERS_SQL = f"""
WITH p AS (SELECT CAST(year(repay_month) AS INTEGER) AS period, city, customer, CAST(sum(repay_amount) AS DECIMAL(38,2)) AS repaid
           FROM {_ROWS} WHERE product = 'Gold' AND repay_month IS NOT NULL GROUP BY 1, 2, 3)
SELECT period, city, customer, repaid, rank FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY period, city ORDER BY repaid DESC, customer) AS INTEGER) AS rank FROM p)
WHERE rank <= 3
"""

DISTINCT_CUSTOMERS_SQL = f"SELECT count(DISTINCT customer) AS customers FROM {_ROWS}"

ACCOUNT_MONTHS_SQL = f"""
WITH e AS (SELECT h.customer_no, h.credit_limit, l.kind, date_trunc('month', {_day('l.month')})::DATE AS month,
                  CASE WHEN amount <= credit_limit THEN amount WHEN kind = 'spend' THEN credit_limit / 2 ELSE credit_limit END::DECIMAL(38,3) AS amount
           FROM card_ledger l JOIN card_holders h ON l.customer = h.customer WHERE kind IN ('spend', 'repayment') AND {_day('l.month')} IS NOT NULL),
     span AS (SELECT customer_no, credit_limit, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM e GROUP BY 1, 2),
     m AS (SELECT span.customer_no, span.credit_limit, span.month, coalesce(sum(amount) FILTER (kind = 'spend'), 0) AS spent,
                  coalesce(sum(amount) FILTER (kind = 'repayment'), 0) AS repaid
           FROM span LEFT JOIN e ON e.customer_no = span.customer_no AND e.month = span.month GROUP BY 1, 2, 3),
     b AS (SELECT *, sum(spent - repaid) OVER w AS balance, count(*) FILTER (repaid <> 0) OVER w AS run FROM m WINDOW w AS (PARTITION BY customer_no ORDER BY month))
SELECT customer_no, month, spent, repaid, balance, balance > credit_limit AS over_limit,
       CAST(count(*) FILTER (repaid = 0) OVER (PARTITION BY customer_no, run ORDER BY month) AS INTEGER) AS months_unpaid
FROM b
"""

SETTLEMENTS_SQL = f"""
WITH e AS (SELECT customer_no, kind, sl_no, {_day('month')} AS day,
                  CASE WHEN amount <= credit_limit THEN amount WHEN kind = 'spend' THEN credit_limit / 2 ELSE credit_limit END::DECIMAL(38,3) AS amount
           FROM card_ledger JOIN card_holders USING (customer) WHERE kind IN ('spend', 'repayment') AND {_day('month')} IS NOT NULL),
     s AS (SELECT *, sum(amount) OVER (PARTITION BY customer_no ORDER BY day, sl_no) AS upto FROM e WHERE kind = 'spend' AND amount > 0),
     r AS (SELECT customer_no, day AS paid_on, sum(sum(amount)) OVER (PARTITION BY customer_no ORDER BY day) AS paid FROM e WHERE kind = 'repayment' AND amount > 0 GROUP BY 1, 2)
SELECT s.customer_no, sl_no, day, amount, least(amount, greatest(upto - coalesce(max(paid), 0), 0)) AS unpaid,
       CASE WHEN max(paid) >= upto THEN greatest(day, min(paid_on) FILTER (paid >= upto)) END AS settled_on
FROM s LEFT JOIN r ON s.customer_no = r.customer_no GROUP BY s.customer_no, sl_no, day, amount, upto
"""

UNUSUAL_SPENDS_SQL = f"""
WITH s AS (SELECT customer_no, sl_no, {_day('month')} AS day, spend_type, amount FROM card_ledger JOIN card_holders USING (customer) WHERE kind = 'spend')
SELECT a.customer_no, a.sl_no, a.day, a.spend_type, a.amount, count(*) AS earlier_spends, sum(b.amount)::DOUBLE / count(*) AS usual_amount
FROM s a JOIN s b ON a.customer_no = b.customer_no AND b.day BETWEEN a.day - 365 AND a.day - 1
GROUP BY a.customer_no, a.sl_no, a.day, a.spend_type, a.amount HAVING count(*) >= 5 AND a.amount * count(*) > 5 * sum(b.amount)
"""
