"""Deterministic one-row-per-key selection as an aggregate.

``min(struct(order..., payload...))`` per key picks the first row in the order.  It is a plain
hash aggregate with map-side partial aggregation, so a key holding a third of all rows costs no
more than any other key -- unlike ``row_number()`` over a window, which sorts every row of the
key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the payload columns of the row that is smallest in ``order``.

    ``order`` entries are ascending expressions; negate numbers or use (is null) flags to get
    descending or NULL-last orders.  Ties that remain are broken by the payload columns.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in payload]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in payload])


def first_overall(df: DataFrame, order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """The single first row of the whole frame in ``order`` (one row, or none if empty)."""
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in payload]
    picked = df.agg(F.min(F.struct(*fields)).alias("_pick")).where(F.col("_pick").isNotNull())
    return picked.select(*[F.col(f"_pick.{c}").alias(c) for c in payload])
