"""Quarter strings such as ``Q2 2025``: quarter, year and a numeric sort key (2025.25)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_quarter(p: Column) -> Column:
    """Digit of the first ``Q`` followed by 1-4 (case-sensitive)."""
    return F.nullif(F.regexp_extract(p, r"Q([1-4])", 1), F.lit("")).try_cast("int")


def period_year(p: Column) -> Column:
    """First run of four ASCII digits."""
    return F.nullif(F.regexp_extract(p, r"([0-9]{4})", 1), F.lit("")).try_cast("int")


def period_sort(year: Column, quarter: Column) -> Column:
    return year.cast("double") + (quarter.cast("double") - F.lit(1.0)) / F.lit(4.0)
