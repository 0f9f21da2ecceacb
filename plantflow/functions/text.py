"""Text cleaning expressions.

Spark's ``trim`` removes only ASCII spaces, while spreadsheet exports carry
no-break spaces and other Unicode white space.  The class below is the set
of characters Python's ``str.strip`` removes: Unicode White_Space plus the
four information separators U+001C..U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus U+001C..U+001F.
WS_CLASS = r"[\s\x1c-\x1f]"
_EDGE_WS = r"(?U)^" + WS_CLASS + r"+|" + WS_CLASS + r"+$"
# White space plus the zero-width space, removed from standard keys.
_KEY_JUNK = r"(?U)[\s\x1c-\x1f\x{200b}]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c) -> Column:
    """Strip Unicode white space at both ends; a null cell becomes ''.

    Most cells begin and end with a visible ASCII character, which two comparisons
    tell; the regex only runs on the others.
    """
    v = F.coalesce(col_of(c), F.lit(""))
    visible = v.between("!", "~") & F.substring(v, -1, 1).between("!", "~")
    return F.when(visible | (v == F.lit("")), v).otherwise(F.regexp_replace(v, _EDGE_WS, ""))


def trim_keep_null(c) -> Column:
    """Strip Unicode white space at both ends, keeping nulls."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def no_ascii_spaces(c) -> Column:
    return F.replace(col_of(c), F.lit(" "), F.lit(""))


def code_key(c) -> Column:
    """Trimmed, upper-cased, ASCII spaces removed: the lot and stop key parts."""
    return no_ascii_spaces(F.upper(trim_text(c)))


def squeeze_spaces(c) -> Column:
    """Upper-cased with every white space (U+00A0 included) removed; zero-width spaces kept."""
    return F.regexp_replace(F.upper(F.coalesce(col_of(c), F.lit(""))), r"(?U)[\s\x1c-\x1f]", "")


def squeeze_key(c) -> Column:
    """Upper-cased with every white space, U+00A0, U+200B and U+3000 removed."""
    return F.regexp_replace(F.upper(F.coalesce(col_of(c), F.lit(""))), _KEY_JUNK, "")


def computed_once(df, columns):
    """Project ``columns`` (name → Column) through a one-row generator.

    Filters on the result cannot be pushed into the projection, so the
    optimizer never copies an expensive parse (dates, numbers) into a later
    filter condition or below a repartition: each row is typed exactly once.
    """
    s = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select(F.inline(F.array(s)))
