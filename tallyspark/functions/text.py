"""Text normalisation used for grouping and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_lower(col: Column | str) -> Column:
    """Trimmed, lower-cased text: the key for case-insensitive comparisons."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def norm_upper(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def strict_bigint(text: Column) -> Column:
    """Trimmed text read as a bigint only if it is an optional sign and digits; else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def trim_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, new lines)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")
