"""Numeric rules: money sums, half-up rounding, safe ratios, binning by explicit edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def money_sum(col: Column | str) -> Column:
    """Exact decimal sum published as decimal(38,2)."""
    return F.sum(col).cast(MONEY)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when the denominator is zero or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """100 x num / den as double; NULL on a zero denominator."""
    return F.try_divide(num.cast("double") * 100.0, den.cast("double"))


def exact_ratio_rounded(num: Column, den: Column, scale: int, precision: int = 10) -> Column:
    """num / den computed in decimal and rounded half up to ``scale`` places.

    Decimal arithmetic avoids the double representation error that would otherwise decide
    ties such as 1.005.
    """
    q = F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def bin_by_edges(value: Column, edges: Sequence[float], labels: Sequence[str] | None = None,
                 closed: str = "right", include_lowest: bool = True) -> Column:
    """Label of the bin that holds ``value``; NULL outside all bins.

    ``closed='right'`` gives bins (e_i, e_{i+1}] (the first also holds e_0 when
    ``include_lowest``); ``closed='left'`` gives [e_i, e_{i+1}).  Without labels the 1-based bin
    number is returned.
    """
    n = len(edges) - 1
    labels = list(labels) if labels is not None else list(range(1, n + 1))
    expr = None
    for i in range(n):
        lo, hi = float(edges[i]), float(edges[i + 1])
        if closed == "right":
            cond = (value > lo) & (value <= hi)
            if include_lowest and i == 0:
                cond = (value >= lo) & (value <= hi)
        else:
            cond = (value >= lo) & (value < hi)
        expr = F.when(cond, F.lit(labels[i])) if expr is None else expr.when(cond, F.lit(labels[i]))
    return expr if expr is not None else F.lit(None)


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int = 10) -> Column:
    """1-based bin of ``value`` among ``bins`` equal widths of [lo, hi]; the last bin is closed.

    Compares against the same edge expressions that are published (lo + k * width), so a value
    on a printed edge always lands in the bin that starts there.
    """
    width = (hi - lo) / F.lit(float(bins))
    b = F.lit(1)
    for k in range(1, bins):
        b = b + F.when(value.cast("double") >= lo + F.lit(float(k)) * width, 1).otherwise(0)
    return F.when(hi == lo, F.lit(1)).otherwise(b)


def edge_label(x: float) -> str:
    """Bin edge as text: no decimals when whole, else two."""
    return f"{x:.0f}" if float(x).is_integer() else f"{x:.2f}"
