"""Calendar rules as Spark column expressions.

The reporting rules follow a SQL Server style calendar in places where Spark's built-ins count
differently; each function says which rule it implements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first; used to read `dd-Mon-yy` day texts.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def months_between_boundaries(start: Column, end: Column) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end`` (31 Jan -> 1 Feb is 1)."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def month_index(ts: Column) -> Column:
    """Months since year 0 -- a sortable integer key for a calendar month."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_start(index: Column) -> Column:
    """First day of the month that :func:`month_index` numbers ``index``."""
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def week_of_year_sunday(ts: Column) -> Column:
    """Week number where week 1 starts on 1 January and every later week starts on a Sunday.

    floor((day of year + weekday of 1 January (Sunday = 1) - 2) / 7) + 1
    """
    jan1_weekday = F.dayofweek(F.trunc(ts, "year"))
    return (F.floor((F.dayofyear(ts) + jan1_weekday - 2) / 7) + 1).cast("int")


def whole_years(start: Column, end: Column, days_per_year: int = 365) -> Column:
    """Whole years between two dates: floor(days / days_per_year), floor toward minus infinity."""
    days = F.datediff(end, start)
    return F.floor(days / F.lit(float(days_per_year))).cast("int")


def parse_day_mon_yy(text: Column, pivot: int = 68) -> Column:
    """Read a `dd-Mon-yy` day text (month name in any case) as a date; anything else is NULL.

    Two-digit years above ``pivot`` are 19yy, the rest 20yy.  A date that does not exist in the
    calendar (30-Feb-21) is NULL as well.
    """
    t = F.trim(text)
    m = F.regexp_extract(t, r"^(\d{2})-([A-Za-z]{3})-(\d{2})$", 0)
    dd = F.regexp_extract(t, r"^(\d{2})-", 1)
    mon = F.lower(F.regexp_extract(t, r"^\d{2}-([A-Za-z]{3})-", 1))
    yy = F.regexp_extract(t, r"-(\d{2})$", 1).cast("int")
    month_no = F.array_position(F.array(*[F.lit(a) for a in MONTH_ABBREVIATIONS]), mon)
    year = F.when(yy > pivot, yy + 1900).otherwise(yy + 2000)
    iso = F.format_string("%04d-%02d-%s", year, month_no.cast("int"), dd)
    return F.when((m != "") & (month_no > 0), F.try_to_date(iso, "yyyy-MM-dd"))
