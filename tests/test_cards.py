"""Card-portfolio jobs against their reference SQL, and the day-text reader on hand-made values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.calendar import parse_day_mon_yy
from tallyspark.plans import cards as C
from tallyspark.plans import cards_sql as Q
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (C.clean_join, Q.CLEAN_JOIN_SQL),
    (C.month_quarantine, Q.MONTH_QUARANTINE_SQL),
    (C.avg_monthly_amounts, Q.AVG_MONTHLY_AMOUNTS_SQL),
    (C.monthly_profit, Q.MONTHLY_PROFIT_SQL),
    (C.top_spend_types, Q.TOP_SPEND_TYPES_SQL),
    (C.top_spend_groups, Q.TOP_SPEND_GROUPS_SQL),
    (C.top_repayers, Q.TOP_REPAYERS_SQL),
    (C.spend_by_city_product_year, Q.SPEND_BY_CITY_PRODUCT_YEAR_SQL),
    (C.spend_by_month_city, Q.SPEND_BY_MONTH_CITY_SQL),
    (C.spend_by_month_product, Q.SPEND_BY_MONTH_PRODUCT_SQL),
    (C.type_spend_by_year, Q.TYPE_SPEND_BY_YEAR_SQL),
    (C.top3_repayers, Q.TOP3_REPAYERS_SQL),
    (C.distinct_customers, Q.DISTINCT_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(fn(spark, base)), duck_rows(base, sql))


def test_day_text_reader(spark):
    texts = ["31-Jan-70", "31-jan-68", "29-Feb-20", "29-Feb-19", "30-FEB-21", " 01-Dec-99 ", "2019/09/20", "1-Jan-20", None,
             "01-Jnx-20"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_mon_yy(F.col("t"))).collect()]
    assert got == [dt.date(1970, 1, 31), dt.date(2068, 1, 31), dt.date(2020, 2, 29), None, None, dt.date(1999, 12, 1),
                   None, None, None, None]


def test_period_must_be_year_or_month(spark, small):
    with pytest.raises(ValueError):
        C.top3_repayers(spark, small, period="Week")
    assert C.top3_repayers(spark, small, period="Month").where("rank > 3").count() == 0
