"""The operators' injection-moulding log: typing, per-key grouping, join to lots.

The log is keyed by ``yyyy-MM-dd_Machine_PartName``.  Counters are summed
per key; descriptive fields take their first non-null value in sheet order
(``min_by`` over ``row_no``, which combines map-side); operator ids are
deduplicated per (key, id) before they are collected, so the collected list
is bounded by the number of distinct operators of a key, never by its rows.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.functions import sql_fragments as sqlf
from plantflow.functions.dates import dmy_or_ymd, mdy_only
from plantflow.functions.keys import injection_key, log_part_token
from plantflow.functions.numbers import exact_sum, parse_number, to_number
from plantflow.functions.text import computed_once, trim_text
from plantflow.sources.feeds import LOG_COUNTERS

LOT_SIDE = ("event_key", "part_code", "qty", "net_s", "process_s", "stop_h", "gph", "mul")


def alias_machines(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Trimmed machine, with a whole-value roster log alias replaced by its machine.

    The roster is a fixed list of machines, so it is broadcast.
    """
    aliases = (roster.filter(F.col("log_alias").isNotNull())
               .select(F.col("log_alias").alias("_alias"), F.col("machine").alias("_canon"))
               .dropDuplicates(["_alias"]))
    t = log.withColumn("machine", trim_text("machine"))
    return (t.join(F.broadcast(aliases), t["machine"] == aliases["_alias"], "left")
            .withColumn("machine", F.coalesce(F.col("_canon"), F.col("machine")))
            .drop("_alias", "_canon"))


def injection_rows_typed(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Every log entry: aliased machine, day-first date, numeric counters, injection key.

    Each entry is parsed once: filters and further columns that read the day would otherwise repeat its
    parsing, in code that grows too large for the JVM to compile.
    """
    texts = ("machine", "part_name", "operator_id", "shift", "notes")
    trimmed = alias_machines(log, roster).select("row_no", "entered_at", *texts, *[trim_text(c).alias(c) for c in ("day", *LOG_COUNTERS)])
    parsed = computed_once(trimmed, {**{c: F.col(c) for c in ("row_no", "entered_at", *texts)}, "day": dmy_or_ymd("day", trimmed=True),
                                     **{c: parse_number(c) for c in LOG_COUNTERS}})
    return parsed.select(
        "row_no", "entered_at", "day", "machine", "part_name", "operator_id", *LOG_COUNTERS,
        injection_key("day", "machine", log_part_token("part_name")).alias("injection_key"),
        "shift", "notes",
    )


def _first(c: str):
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("row_no"))).alias(c)


def group_log(rows: DataFrame, key_col: str = "injection_key") -> DataFrame:
    """Collapse typed log rows per key: counter sums, first values, ordered distinct operators."""
    keyed = rows.filter(F.col(key_col).isNotNull())
    base = keyed.groupBy(key_col).agg(
        _first("day"), _first("machine"), _first("shift"), _first("notes"), _first("entered_at"),
        F.min("row_no").alias("first_row_no"),
        *[exact_sum(c).alias(c) for c in LOG_COUNTERS],
    )
    ops = (keyed.filter(F.col("operator_id").isNotNull())
           .groupBy(key_col, "operator_id").agg(F.min("row_no").alias("_seen"))
           .groupBy(key_col).agg(F.array_sort(F.collect_list(F.struct("_seen", "operator_id"))).alias("_ops"))
           .select(key_col, F.transform("_ops", lambda s: s["operator_id"]).alias("operator_ids")))
    return (base.join(ops, key_col, "left")
            .withColumn("operator_ids", F.coalesce("operator_ids", F.array().cast("array<string>"))))


def injection_grouped(log: DataFrame, roster: DataFrame, days: Optional[Sequence] = None) -> DataFrame:
    rows = injection_rows_typed(log, roster)
    if days is not None:
        rows = rows.filter(F.col("day").isin(list(days)))
    return group_log(rows)


def attach_lots(grouped: DataFrame, enriched: DataFrame) -> DataFrame:
    """Each key once per detail row with the same injection key; once with nulls if none."""
    lot_side = enriched.select("injection_key", *LOT_SIDE)
    return grouped.join(lot_side, "injection_key", "left")


UNIFIED_COLUMNS = (
    "injection_key", "day", "machine", "shift", "notes", "entered_at", "first_row_no",
    "operator_ids", *LOG_COUNTERS, *LOT_SIDE,
)


def injection_unified(log: DataFrame, roster: DataFrame, enriched: DataFrame,
                      days: Optional[Sequence] = None) -> DataFrame:
    return attach_lots(injection_grouped(log, roster, days), enriched).select(*UNIFIED_COLUMNS)


def injection_rows_month_first(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Typed rows whose key date is read month first (M/d/yyyy only)."""
    a = alias_machines(log, roster)
    key_day = mdy_only("day")
    return a.select(
        "row_no", "entered_at",
        dmy_or_ymd("day").alias("day"),
        "machine", "part_name", "operator_id",
        *[to_number(c).alias(c) for c in LOG_COUNTERS],
        injection_key(key_day, F.col("machine"), log_part_token("part_name")).alias("injection_key"),
        "shift", "notes",
    )


AS_WRITTEN_COLUMNS = (
    "injection_key", "day", "machine", "first_row_no", "operator_ids", "rejects", "logged_qty",
    "event_key", "qty", "net_s", "process_s", "stop_h",
)


def injection_unified_as_written(log: DataFrame, roster: DataFrame, enriched: DataFrame) -> DataFrame:
    """The log summary keyed on month-first dates, joined to lots like the corrected one."""
    grouped = group_log(injection_rows_month_first(log, roster))
    return attach_lots(grouped, enriched)


# Reference SQL (DuckDB) of injection_rows_typed, for tests.
INJECTION_ROWS_TYPED_SQL = f"""WITH {sqlf.log_typed_cte()}
SELECT row_no, entered_at, day, machine, part_name, operator_id, rejects, shots, cavities, logged_qty,
  logged_qty_real, injection_key FROM log_rows"""
