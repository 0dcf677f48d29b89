"""Streaming jobs: several batches, a restart, a replayed batch, and late rows -- same answer as batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyspark.plans.retail import LINE_KEYS
from tallyspark.streaming import order_feed as S
from tests.compare import assert_same_rows, duck_rows, spark_rows


def _split_source(spark, small, folder):
    lines = spark.read.parquet(f"{small}/order_lines.parquet")
    # Three files by row hash: every file spans all months, so later files carry late rows for old months.
    parts = [lines.where(F.abs(F.xxhash64("order_id", "product_id", "loaded_at")) % 3 == i) for i in range(3)]
    for i, p in enumerate(parts):
        p.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"stage{i}"))
    return [os.path.join(folder, f"stage{i}") for i in range(3)]


def _publish(stage_dir, src_dir, name):
    part = [f for f in os.listdir(stage_dir) if f.endswith(".parquet")][0]
    os.link(os.path.join(stage_dir, part), os.path.join(src_dir, name))


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture(params=[2, 16])
def merged_parts(request, monkeypatch):
    """Merge after every second batch, or never within a test."""
    monkeypatch.setattr(S, "MERGED_PARTS", request.param)


def test_line_totals_restart_and_replay(spark, small, scratch, merged_parts):
    stages = _split_source(spark, small, scratch)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    table, ckpt = os.path.join(scratch, "lines"), os.path.join(scratch, "ckpt-lines")
    _publish(stages[0], src, "order_lines_0.parquet")
    _publish(stages[1], src, "order_lines_1.parquet")
    S.start_line_totals(S.order_line_stream(spark, src, max_files_per_trigger=1), table, ckpt).awaitTermination()
    _publish(stages[2], src, "order_lines_2.parquet")
    S.start_line_totals(S.order_line_stream(spark, src, max_files_per_trigger=1), table, ckpt).awaitTermination()
    _drop_last_commit(ckpt)
    S.start_line_totals(S.order_line_stream(spark, src, max_files_per_trigger=1), table, ckpt).awaitTermination()
    got = S.read_line_totals(spark, table)
    keys = ", ".join(LINE_KEYS)
    want = duck_rows(small, f"SELECT {keys}, count(*) AS units, CAST((mrp - discount) * count(*) AS DECIMAL(38,2)) AS total "
                            f"FROM order_lines GROUP BY {keys}")
    assert_same_rows(spark_rows(got), want)


def test_merged_parts_are_read_once(spark, scratch, monkeypatch):
    """Eleven batches of one row each: every row counts once, whichever parts have been merged."""
    monkeypatch.setattr(S, "MERGED_PARTS", 3)
    for batch in [*range(11), 8, 10]:
        S.add_part(spark.range(1).selectExpr("id AS k", f"{batch} AS n"), batch, f"{scratch}/t", ["k"], {"n": "bigint"})
        if batch == 10:
            assert [tuple(r) for r in S.read_parts(spark, f"{scratch}/t", ["k"], {"n": "bigint"}).collect()] == [(0, 55)]
    levels = sorted(os.listdir(f"{scratch}/t"))
    assert levels == ["level=0", "level=1", "level=2"]


def test_monthly_sales_restart_and_replay(spark, small, scratch, merged_parts):
    stages = _split_source(spark, small, scratch)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    table, ckpt = os.path.join(scratch, "monthly"), os.path.join(scratch, "ckpt-monthly")
    _publish(stages[0], src, "order_lines_0.parquet")
    S.start_monthly_sales(S.order_line_stream(spark, src, max_files_per_trigger=1), table, ckpt).awaitTermination()
    _publish(stages[1], src, "order_lines_1.parquet")
    _publish(stages[2], src, "order_lines_2.parquet")
    S.start_monthly_sales(S.order_line_stream(spark, src, max_files_per_trigger=1), table, ckpt).awaitTermination()
    _drop_last_commit(ckpt)
    S.start_monthly_sales(S.order_line_stream(spark, src, max_files_per_trigger=1), table, ckpt).awaitTermination()
    want = duck_rows(small, "SELECT CAST(year(bill_ts) AS INTEGER), CAST(month(bill_ts) AS INTEGER), count(*), "
                            "CAST(sum(mrp - discount) AS DECIMAL(38,2)), count(DISTINCT order_id) FROM order_lines GROUP BY 1, 2")
    assert_same_rows(spark_rows(S.read_monthly_sales(spark, table)), want)


def test_registered_stream_queries_cover_whole_table(spark, small):
    assert S.line_totals_upsert(spark, small).agg(F.sum("units")).collect()[0][0] == \
        spark.read.parquet(f"{small}/order_lines.parquet").count()
    assert S.monthly_sales(spark, small).agg(F.sum("units")).collect()[0][0] == \
        spark.read.parquet(f"{small}/order_lines.parquet").count()
