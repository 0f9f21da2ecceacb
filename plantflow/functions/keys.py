"""Join keys between the feeds.

* event_key     ``yyyy-MM-dd_MACHINE_PART``: lots to stops, upper-cased,
                ASCII spaces removed; an unreadable stop date reads ``NaT``.
* standard_key  ``MACHINEPART``: lots to standards, no separator, every
                kind of white space removed.
* injection_key ``yyyy-MM-dd_Machine_PartName``: operators' log to lots,
                ASCII spaces removed, case kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantflow.functions.text import code_key, col_of, no_ascii_spaces, squeeze_key, trim_text


def iso_day(day) -> Column:
    """A date as yyyy-MM-dd (a date cast to text is ISO)."""
    return col_of(day).cast("string")


def trimmed_event_key(day, machine, part) -> Column:
    """event_key from already trimmed machine and part texts."""
    return F.concat(F.coalesce(iso_day(day), F.lit("NaT")), F.lit("_"),
                    no_ascii_spaces(F.upper(col_of(machine))), F.lit("_"),
                    no_ascii_spaces(F.upper(col_of(part))))


def event_key(day, machine, part) -> Column:
    return F.concat(
        F.coalesce(iso_day(day), F.lit("NaT")), F.lit("_"),
        code_key(machine), F.lit("_"), code_key(part),
    )


def machine_key(machine) -> Column:
    """Trimmed machine, upper-cased, ASCII spaces removed ('b 2' → 'B2')."""
    return code_key(machine)


def standard_key(machine, part) -> Column:
    return F.concat(squeeze_key(machine), squeeze_key(part))


def injection_key(day, machine, name) -> Column:
    """Null when day is null; ``name`` is the already cleaned part-name column."""
    return F.concat(
        iso_day(day), F.lit("_"),
        no_ascii_spaces(trim_text(machine)), F.lit("_"), col_of(name),
    )


def log_part_token(part_name) -> Column:
    """Part name as it enters the injection key: trimmed, no ASCII spaces, null as blank."""
    return no_ascii_spaces(trim_text(part_name))
