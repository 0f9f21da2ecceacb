"""Date parsing expressions for the spreadsheet date formats.

Every format is gated by a regex of its exact shape before ``try_to_date``
runs, so a value is read by at most the formats it literally matches and
invalid calendar dates (31/02) come out null.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantflow.functions.text import col_of, trim_text

DMY4 = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DMY2 = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"
YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Date part, then an optional ' H:mm' or ' H:mm:ss'.
_STAMP = r"^([0-9/-]+)( ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?)?$"
# The same with a time that exists.
_VALID_STAMP = r"^[0-9/-]+( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?$"


def _gated(text: Column, shape: str, fmt: str) -> Column:
    return F.when(text.rlike(shape), F.try_to_date(text, fmt))


def strict_dmy(c, trimmed: bool = False) -> Column:
    """Exactly d/M/yyyy (1-2 digit day and month, 4-digit year), else null."""
    t = col_of(c) if trimmed else trim_text(c)
    return _gated(t, DMY4, "d/M/yyyy")


def dmy_or_ymd(c, trimmed: bool = False) -> Column:
    """d/M/yyyy, else yyyy-M-d, else null (the operators' log day)."""
    t = col_of(c) if trimmed else trim_text(c)
    return F.coalesce(_gated(t, DMY4, "d/M/yyyy"), _gated(t, YMD, "yyyy-M-d"))


def mdy_only(c) -> Column:
    """Month first: only M/d/yyyy is read; everything else is null."""
    t = trim_text(c)
    return _gated(t, DMY4, "M/d/yyyy")


def may_name_day(c, days: Iterable[date]) -> Column:
    """Whether a cell may hold one of ``days``, in any layout the feeds use.

    One search of the raw text, far cheaper than parsing it.  It passes every
    cell that reads as one of the days and a few that read as others.
    """
    forms = {form for d in days for form in (
        f"0?{d.day}/0?{d.month}/({d.year:04d}|{d.year % 100:02d})", f"0?{d.month}/0?{d.day}/{d.year:04d}",
        f"{d.year:04d}-0?{d.month}-0?{d.day}")}
    return col_of(c).rlike(f"(?<![0-9])({'|'.join(sorted(forms))})(?![0-9])") if forms else F.lit(False)


def _stamp_parts(c):
    t = trim_text(c)
    ok = t.rlike(_STAMP)
    date_part = F.when(ok, F.regexp_extract(t, _STAMP, 1))
    has_time = F.regexp_extract(t, _STAMP, 2) != F.lit("")
    hh = F.regexp_extract(t, _STAMP, 3)
    mm = F.regexp_extract(t, _STAMP, 4)
    ss = F.regexp_extract(t, _STAMP, 6)
    return date_part, has_time, hh, mm, ss


def day_first_date(date_part: Column) -> Column:
    """First of d/M/yyyy, yyyy-M-d, d/M/yy (20yy) and M/d/yyyy that is a valid date."""
    return F.coalesce(
        _gated(date_part, DMY4, "d/M/yyyy"),
        _gated(date_part, YMD, "yyyy-M-d"),
        _gated(date_part, DMY2, "d/M/yy"),
        _gated(date_part, DMY4, "M/d/yyyy"),
    )


def stamp_part_columns(trimmed) -> dict:
    """Date text and H, mm, ss of an already trimmed 'date[ H:mm[:ss]]' cell, as columns."""
    t = col_of(trimmed)
    return {
        "_date_part": F.when(t.rlike(_STAMP), F.regexp_extract(t, _STAMP, 1)),
        "_hh": F.regexp_extract(t, _STAMP, 3),
        "_mm": F.regexp_extract(t, _STAMP, 4),
        "_ss": F.regexp_extract(t, _STAMP, 6),
    }


def stamp_day(trimmed) -> Column:
    """The day of an already trimmed 'date[ H:mm[:ss]]' cell, as in :func:`stop_start`, without reading its time."""
    t = col_of(trimmed)
    return day_first_date(F.when(t.rlike(_VALID_STAMP), F.substring_index(t, " ", 1)))


def stop_start_from_parts(date_part, hh, mm, ss):
    """(day, started_at) from the columns of :func:`stamp_part_columns`."""
    return _start_from(col_of(date_part), col_of(hh) != F.lit(""), col_of(hh), col_of(mm), col_of(ss))


def started_from_day(day, hh, mm, ss) -> Column:
    """The start timestamp from an already validated ``day`` column and its time texts.

    Built from the date column rather than the date expression, so the date
    is parsed once and only read here.
    """
    d = col_of(day)
    has_time = col_of(hh) != F.lit("")

    def part(c):
        return F.when(has_time & (col_of(c) != F.lit("")), col_of(c).try_cast("int")).otherwise(F.lit(0))

    return F.when(d.isNotNull(), F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), part(hh), part(mm), part(ss).cast("decimal(16,6)")))


def stop_start(c):
    """(day, started_at) of a stop start: day-first date with an optional time.

    A time that is present must be a valid H:mm or H:mm:ss, otherwise both
    are null.  started_at is midnight when no time is given.
    """
    date_part, has_time, hh, mm, ss = _stamp_parts(c)
    return _start_from(date_part, has_time, hh, mm, ss)


def _start_from(date_part, has_time, hh, mm, ss):
    d = day_first_date(date_part)
    h = hh.try_cast("int")
    m = mm.try_cast("int")
    s = F.when(ss == F.lit(""), F.lit(0)).otherwise(ss.try_cast("int"))
    time_ok = (~has_time) | ((h < 24) & (m < 60) & (s < 60))
    day = F.when(time_ok, d)
    started = F.when(
        day.isNotNull(),
        F.make_timestamp_ntz(
            F.year(d), F.month(d), F.dayofmonth(d),
            F.when(has_time, h).otherwise(F.lit(0)),
            F.when(has_time, m).otherwise(F.lit(0)),
            F.when(has_time, s).otherwise(F.lit(0)).cast("decimal(16,6)"),
        ),
    )
    return day, started


def month_start(c) -> Column:
    return F.trunc(col_of(c), "month")


def week_monday(c) -> Column:
    """The Monday on or before the date."""
    d = col_of(c)
    return F.date_sub(d, F.weekday(d))
