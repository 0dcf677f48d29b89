"""The order-line feed as a Structured Streaming source, with two restartable jobs.

* **line totals** -- units and total per line key (the nine line columns), upserted as rows
  arrive;
* **monthly sales** -- units, sales and distinct orders per bill month, with late rows still
  updating the month they belong to.

No row may be dropped however late it lands, so neither job could ever forget a key.  Instead of
keeping running totals, each micro-batch is summed by itself and written as one part of the table; readers add
the parts up.  Sixteen parts in a row are merged into one of the next level, sixteen of those again,
so readers meet few parts, and a row is rewritten once per level.  The work of a batch thus follows the
batch, not the table.  A batch replayed after a failure writes the same parts again, so a restart from the
checkpoint never counts a row twice.  Parts that have been merged stay until the table's owner deletes them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.numeric import MONEY
from tallyspark.plans.retail import LINE_KEYS
from tallyspark.session import exists, staging_path
from tallyspark.sources.published import matching, publish, published

#: Parts merged into one.
MERGED_PARTS = 16

#: Sums kept per line, and per month and order, with their types.
LINE_SUMS = {"units": "bigint"}
ORDER_KEYS = ["year", "month", "order_id"]
ORDER_SUMS = {"units": "bigint", "sales": MONEY}


def order_line_stream(spark: SparkSession, source_dir: str, pattern: str = "order_lines*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files, or folders of part files, matching ``pattern`` in ``source_dir`` as an append stream."""
    path = f"{source_dir.rstrip('/')}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _part(table_dir: str, level: int, number: int) -> str:
    return f"{table_dir}/level={level}/part={number}"


def _summed(parts: DataFrame, keys: list[str], sums: dict[str, str]) -> DataFrame:
    return parts.groupBy(*keys).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in sums.items()])


def add_part(batch: DataFrame, batch_id: int, table_dir: str, keys: list[str], sums: dict[str, str]) -> None:
    """Write the sums of one micro-batch, and merge the parts that it completes."""
    _summed(batch, keys, sums).write.mode("overwrite").parquet(_part(table_dir, 0, batch_id))
    level, number = 0, batch_id
    while number % MERGED_PARTS == MERGED_PARTS - 1:
        parts = [_part(table_dir, level, n) for n in range(number - MERGED_PARTS + 1, number + 1)]
        merged = _summed(batch.sparkSession.read.parquet(*parts), keys, sums)
        level, number = level + 1, number // MERGED_PARTS
        merged.write.mode("overwrite").parquet(_part(table_dir, level, number))


def read_parts(spark: SparkSession, table_dir: str, keys: list[str], sums: dict[str, str]) -> DataFrame:
    """The table so far: the sums of all parts, each batch read in the most merged part that has it."""
    done = matching(spark, f"{table_dir}/level=*/part=*/_SUCCESS")
    found = sorted(((int(level), int(number)) for level, number in (re.findall(r"=([0-9]+)/", path)[-2:] for path in done)), reverse=True)
    chosen: list[tuple[int, int]] = []
    for level, number in found:
        if not any(number // MERGED_PARTS ** (above - level) == at for above, at in chosen if above > level):
            chosen.append((level, number))
    return _summed(spark.read.parquet(*[_part(table_dir, *one) for one in chosen]), keys, sums)


def _start(rows: DataFrame, table_dir: str, checkpoint: str, available_now: bool, keys: list[str], sums: dict[str, str]) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: add_part(batch, batch_id, table_dir, keys, sums)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


# ---------------------------------------------------------------------------------------------
# Line totals
# ---------------------------------------------------------------------------------------------

def start_line_totals(stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the upserting line-totals job; ``checkpoint`` makes restarts exactly-once."""
    return _start(stream.select(*LINE_KEYS, F.lit(1).alias("units")), table_dir, checkpoint, available_now, LINE_KEYS, LINE_SUMS)


def read_line_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Units and total of every line so far."""
    return read_parts(spark, table_dir, LINE_KEYS, LINE_SUMS).select(
        *LINE_KEYS, "units", ((F.col("mrp") - F.col("discount")) * F.col("units")).cast(MONEY).alias("total"))


def line_totals_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Stream the order-line table of ``base`` into a fresh upsert table and return its final state."""
    table = staging_path(spark, "line-totals")
    q = start_line_totals(order_line_stream(spark, base), table, f"{table}-checkpoint")
    q.awaitTermination()
    if not exists(spark, table):
        return spark.createDataFrame([], read_line_totals_schema(spark, base))
    return read_line_totals(spark, table)


def read_line_totals_schema(spark: SparkSession, base: str):
    src = spark.read.option("pathGlobFilter", "order_lines*.parquet").parquet(base)
    return (src.groupBy(*LINE_KEYS).agg(F.count(F.lit(1)).alias("units"))
            .select(*LINE_KEYS, "units", ((F.col("mrp") - F.col("discount")) * F.col("units")).cast(MONEY).alias("total"))
            .schema)


# ---------------------------------------------------------------------------------------------
# Monthly sales
# ---------------------------------------------------------------------------------------------

def start_monthly_sales(stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the monthly-sales job, which keeps units and sales per month and order.

    Orders are kept because a later batch may bring more rows of an order already counted.
    """
    rows = stream.select(F.year("bill_ts").alias("year"), F.month("bill_ts").alias("month"), "order_id", F.lit(1).alias("units"),
                         (F.col("mrp") - F.col("discount")).alias("sales"))
    return _start(rows, table_dir, checkpoint, available_now, ORDER_KEYS, ORDER_SUMS)


def read_monthly_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """Units, sales and distinct orders of every month so far."""
    return read_parts(spark, table_dir, ORDER_KEYS, ORDER_SUMS).groupBy("year", "month").agg(
        F.sum("units").alias("units"), F.sum("sales").cast(MONEY).alias("sales"), F.count(F.lit(1)).alias("orders"))


def monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Stream the order-line table of ``base``, write the monthly table that results, and return it."""
    table = staging_path(spark, "monthly-sales")
    q = start_monthly_sales(order_line_stream(spark, base), table, f"{table}-checkpoint")
    q.awaitTermination()
    if not exists(spark, table):
        return spark.createDataFrame([], "year int, month int, units bigint, sales decimal(38,2), orders bigint")
    publish(spark, f"{table}-published", {"monthly": read_monthly_sales(spark, table)})
    return published(spark, f"{table}-published", "monthly")
