"""Sales forecasts and staff risks: rows and past figures against DuckDB, quality on held-out time, and made-up series."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import attrition_risk, forecast, publish
from tallyspark.sources.published import published
from tests.compare import assert_same_rows, duck_rows, spark_rows

ACTUAL_SALES_SQL = """
WITH s AS (SELECT 'store' AS level, delivered_store_id AS name, date_trunc('month', bill_ts)::DATE AS month, mrp - discount AS sales FROM order_lines
           UNION ALL SELECT 'category', replace(category, '#N/A', 'Not Available'), date_trunc('month', bill_ts)::DATE, mrp - discount
           FROM order_lines JOIN product_info USING (product_id)),
     m AS (SELECT unnest(generate_series(max(month) - INTERVAL 5 MONTH, max(month), INTERVAL 1 MONTH))::DATE AS month FROM s)
SELECT g.level, g.name, m.month, coalesce(sum(sales) FILTER (s.month = m.month), 0) AS sales,
       coalesce(sum(sales) FILTER (s.month = m.month - INTERVAL 1 YEAR), 0) AS year_before
FROM (SELECT DISTINCT level, name FROM s) g CROSS JOIN m JOIN s ON g.level = s.level AND g.name = s.name GROUP BY 1, 2, 3
"""


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_forecast_beats_repeating_last_year(spark, request, scratch, which):
    base = request.getfixturevalue(which)
    table = publish.sales_forecast(spark, base, scratch)
    past = duck_rows(base, ACTUAL_SALES_SQL)
    assert_same_rows(spark_rows(table.where("kind = 'test'").select("level", "name", "month", "actual")), [r[:4] for r in past])
    assert table.where("kind = 'forecast' AND actual IS NULL").count() == 2 * len(past) and not table.where("forecast IS NULL").count()
    for level, error, _ in published(spark, scratch, "test_errors").collect():
        assert error < float(sum(abs(r[3] - r[4]) for r in past if r[0] == level))


def _series(spark, *sales):
    rows = [("store", str(n), 2020 * 12, [Decimal(v) for v in s]) for n, s in enumerate(sales)]
    return spark.createDataFrame(rows, "level string, name string, first int, sales array<decimal(38,2)>")


def test_seasons_are_repeated_and_noise_is_averaged(spark):
    year = [100 * (m % 12) ** 2 for m in range(30)]
    found = forecast.forecasts(_series(spark, year)).orderBy("month").collect()
    assert [(r.month, r.forecast) for r in found] == [(dt.date(2020 + m // 12, m % 12 + 1, 1), year[m % 12]) for m in range(24, 42)]
    assert [r.kind for r in found] == ["test"] * 6 + ["forecast"] * 12
    noise = [(0, 40, 20, 60, 30)[m * m % 5] + 10 * (m % 7) for m in range(30)]
    assert {r.forecast for r in forecast.forecasts(_series(spark, noise)).where("kind = 'test'").collect()} == {sum(noise[12:24]) / 12}


def test_short_tables_have_forecasts(spark):
    rows = forecast.forecasts(_series(spark, [5, 7])).orderBy("month").collect()
    assert [(r.kind, r.forecast) for r in rows] == [("test", 0)] * 2 + [("forecast", 6)] * 12
    assert not forecast.forecasts(_series(spark, [5]).limit(0)).count()


PRESENT_SQL = """
WITH e AS (SELECT DISTINCT emp_no, hire_date, CASE WHEN "left" THEN last_date END AS gone FROM employees WHERE NOT "left" OR last_date >= hire_date),
     d AS (SELECT max(gone) AS day FROM e)
SELECT 'current' AS kind, emp_no, NULL AS left_within FROM e, d WHERE hire_date <= day AND (gone IS NULL OR gone > day)
UNION ALL SELECT 'test', emp_no, coalesce(gone <= day, false) FROM e, d WHERE hire_date <= day - 365 AND (gone IS NULL OR gone > day - 365)
"""


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_those_at_risk_leave_more_often(spark, request, scratch, which):
    base = request.getfixturevalue(which)
    table = publish.staff_at_risk(spark, base, scratch)
    assert_same_rows(spark_rows(table.select("kind", "emp_no", "left_within")), duck_rows(base, PRESENT_SQL))
    ranks = table.groupBy("kind").agg(F.sort_array(F.collect_list(F.struct("rank", -F.col("risk"), "emp_no"))).alias("r")).collect()
    for _, rows in ranks:
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) and [r[1:] for r in rows] == sorted(r[1:] for r in rows)
    result = published(spark, scratch, "test_result").first()
    assert result.leavers_in_top_fifth / result.top_fifth > 1.3 * result.leavers / result.staff


def test_later_leavers_do_not_change_earlier_risks(spark, small, scratch):
    emp = spark.read.parquet(f"{small}/employees.parquet")
    day = dt.date(2003, 6, 30)
    later = F.col("last_date") > F.lit(day - dt.timedelta(days=365))
    emp.withColumn("left", F.col("left") & ~F.coalesce(later, F.lit(False))).withColumn("last_date", F.when(~later, F.col("last_date"))).write.parquet(f"{scratch}/employees.parquet")
    risks = lambda base: {r.emp_no: r.risk for r in attrition_risk.attrition_risk(spark, base, day).where("kind = 'test'").collect()}
    assert len(set(risks(small).values())) > 10 and risks(scratch) == risks(small)


def test_staff_without_earlier_years(spark, small, scratch):
    emp = spark.read.parquet(f"{small}/employees.parquet")
    emp.where("emp_no IS NULL").write.parquet(f"{scratch}/employees.parquet")
    assert not attrition_risk.attrition_risk(spark, scratch).count()
    first = emp.agg(F.min("hire_date")).first()[0]
    assert {(r.kind, r.risk) for r in attrition_risk.attrition_risk(spark, small, first).collect()} == {("current", 0.0)}
