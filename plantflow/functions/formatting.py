"""Report cell formats.

``format_number(x, '0.00')`` rounds the exact binary value half-even and
prints no grouping separators, which is what Python's ``'%.2f'`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantflow.functions.text import col_of

DASH = "-"


def two_decimals(x) -> Column:
    return F.call_function("format_number", col_of(x).cast("double"), F.lit("0.00"))


def percent_cell(ratio) -> Column:
    """Ratio × 100 with two decimals and '%'; null → '-'."""
    r = col_of(ratio)
    return F.coalesce(F.concat(two_decimals(r * F.lit(100.0)), F.lit("%")), F.lit(DASH))


def hours_cell(h) -> Column:
    return F.coalesce(two_decimals(h), F.lit(DASH))


def count_cell(n) -> Column:
    """Rounded half to even, no decimals; null → '-'."""
    return F.coalesce(F.bround(col_of(n).cast("double"), 0).cast("bigint").cast("string"), F.lit(DASH))


def day_label(day, letters: str = "LMXJV") -> Column:
    """'8/01 (L)': unpadded day, padded month, weekday letter."""
    d = col_of(day)
    return F.concat(
        F.date_format(d, "d/MM"), F.lit(" ("),
        F.substring(F.lit(letters), F.weekday(d) + 1, 1), F.lit(")"),
    )
