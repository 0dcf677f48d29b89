"""Published tables equal the frames they come from, and a run replaces the one before as a whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import cards, pages, publish, retail, workforce
from tallyspark.sources.published import publish as publish_tables
from tallyspark.sources.published import published
from tests.compare import assert_same_rows, spark_rows

JOBS = [
    (publish.clean_orders, retail.clean_orders, ["payments_by_type", "dropped"]),
    (publish.joined_lines, retail.joined_lines, []),
    (publish.final_data, workforce.final_data, []),
    (publish.clean_join, cards.clean_join, ["quarantine"]),
    (publish.month_quarantine, cards.month_quarantine, []),
    (publish.product_prices, pages.product_prices, ["pages_without_cards"]),
]


@pytest.mark.parametrize(("job", "frame", "beside"), JOBS, ids=[j[0].__name__ for j in JOBS])
def test_published_table(spark, small, scratch, job, frame, beside):
    want = spark_rows(frame(spark, small))
    for _ in range(2):
        assert_same_rows(spark_rows(job(spark, small, f"{scratch}/out")), want)
    for name in beside:
        assert published(spark, f"{scratch}/out", name).columns


def test_job_that_stops_between_two_tables_changes_nothing(spark, scratch):
    out = f"{scratch}/out"
    with pytest.raises(FileNotFoundError):
        published(spark, out, "a")
    table = lambda value: spark.range(1).select(F.lit(value).alias("run"))
    publish_tables(spark, out, {"a": table(1), "b": table(1)})
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, out, {"a": table(2), "b": spark.range(1).select(F.raise_error(F.lit("stopped")).alias("run"))})
    assert [published(spark, out, name).first()["run"] for name in "ab"] == [1, 1]
    publish_tables(spark, out, {"a": table(3), "b": table(3)})
    assert [published(spark, out, name).first()["run"] for name in "ab"] == [3, 3]
