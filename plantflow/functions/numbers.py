"""Number parsing and rounding expressions.

Text measures are numbers only when they are plain decimals; anything else
(decimal commas, dotted thousands, letters, blanks) counts as 0.  The regex
gate keeps Spark from accepting forms such as ``1d``, ``0x1p3`` or ``nan``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantflow.functions.text import col_of, trim_text

MILLION = 1e6
#: Larger numbers do not fit a whole number of millionths.
MOST_SCALED = 9e12
# Optional sign, digits with an optional point and fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(trimmed) -> Column:
    """An already trimmed plain decimal → double; anything else → 0.0."""
    t = col_of(trimmed)
    return F.coalesce(F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double")), F.lit(0.0))


def to_number(c) -> Column:
    """Trimmed plain decimal → double; anything else → 0.0."""
    return parse_number(trim_text(c))


def to_comma_number(c) -> Column:
    """Trimmed, every ',' read as '.', then :func:`parse_number` ('62,5' → 62.5, '1.234,5' → 0)."""
    return parse_number(F.translate(trim_text(c), ",", "."))


def to_hours_2dp(seconds) -> Column:
    """Positive seconds → hours rounded half-even to 2 decimals; otherwise 0."""
    s = col_of(seconds)
    return F.when(s > 0, F.rint(s / F.lit(3600.0) * F.lit(100.0)) / F.lit(100.0)).otherwise(F.lit(0.0))


def exact_sum(c) -> Column:
    """The sum of measures, the same for any order of the rows.

    Doubles round differently in each order.  Measures are typed with few decimals, so they are summed as
    whole millionths.  If one has more decimals, or the total is too large, the doubles are summed after all.
    """
    x = col_of(c)
    scaled = F.rint(x * F.lit(MILLION))
    fits = (F.abs(x) < F.lit(MOST_SCALED)) & (scaled / F.lit(MILLION) == x)
    return F.coalesce(F.when(F.bool_and(fits), F.try_sum(scaled.try_cast("bigint")) / F.lit(MILLION)), F.sum(x))


def exact_mean(c) -> Column:
    return exact_sum(c) / F.count(col_of(c))
