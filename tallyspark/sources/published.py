"""Tables that belong together, replaced together.

A job that writes several tables puts each run into a folder of its own and marks it complete last.
Readers take the latest complete run, so a job that stops between two writes leaves them the earlier run
whole, and never tables of two runs side by side. Earlier runs stay until their owner deletes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

COMPLETE = "_COMPLETE"


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it knows it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``, on whatever file system it names."""
    files, target = _hadoop(spark, pattern)
    return [str(found.getPath()) for found in files.globStatus(target) or []]


def publish(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]]) -> None:
    """Write all ``tables`` as Parquet, then make them what readers of ``folder`` see.

    A table can be given as a function of those written before it, such as a report on them.
    """
    written: dict[str, DataFrame] = {}
    run = f"{folder}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        (table(written) if callable(table) else table).write.parquet(f"{run}/{name}")
        written[name] = spark.read.parquet(f"{run}/{name}")
    files, mark = _hadoop(spark, f"{run}/{COMPLETE}")
    files.create(mark, False).close()


def published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the latest complete run in ``folder``."""
    runs = matching(spark, f"{folder}/run-*/{COMPLETE}")
    if not runs:
        raise FileNotFoundError(f"no complete run in {folder}")
    return spark.read.parquet(f"{max(runs).removesuffix(COMPLETE)}{name}")
