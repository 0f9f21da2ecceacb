"""Machine stops: typing, the length limit, totals and reason breakdown per event key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions.dates import may_name_day, stamp_day, stamp_part_columns, started_from_day, stop_start_from_parts
from plantflow.functions.keys import trimmed_event_key
from plantflow.functions.numbers import exact_sum, parse_number, to_hours_2dp, to_number
from plantflow.functions.text import computed_once, trim_text
from plantflow.functions import sql_fragments as sqlf


def stop_rows_typed(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG, started: bool = True,
                   exported: bool = True) -> DataFrame:
    """Every stop row typed: day-first start, seconds, reason, event key, keep flag.

    Built in stages (trim, split the start into date and time parts, parse)
    so each cell is trimmed and matched once.  ``started=False`` skips the
    full start timestamp, which only the typed-rows view shows;
    ``exported=False`` leaves out the export time.
    """
    stamp = ("exported_at",) if exported else ()
    trimmed = stops.select(*[trim_text(c).alias(c) for c in ("start", "machine", "recipe", "seconds", "message")],
                           *stamp)
    cells = ("machine", "recipe", "seconds", "message", *stamp)
    if started:
        parts = trimmed.select("*", *[v.alias(k) for k, v in stamp_part_columns("start").items()])
        day, _ = stop_start_from_parts("_date_part", "_hh", "_mm", "_ss")
        dated = parts.select(day.alias("day"), "_hh", "_mm", "_ss", *cells)
    else:
        dated = trimmed.select(stamp_day("start").alias("day"), *cells)
    typed = dated.select(
        "day",
        *([started_from_day("day", "_hh", "_mm", "_ss").alias("started_at")] if started else []),
        "machine", "recipe",
        parse_number(F.col("seconds")).alias("seconds"),
        F.col("message").alias("reason"),
        *stamp,
    )
    return computed_once(typed, {
        **{c: F.col(c) for c in typed.columns},
        "event_key": trimmed_event_key("day", "machine", "recipe"),
        "kept": F.col("seconds") < cfg.max_stop_s,
    })


def kept_stop_rows(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG, days=None,
                   exported: bool = False) -> DataFrame:
    """Typed stops within the length limit; those of other days than ``days`` are dropped before they are parsed."""
    if days is None:
        return stop_rows_typed(stops, cfg, False, exported).filter("kept")
    near = stops.filter(may_name_day("start", days))
    return stop_rows_typed(near, cfg, False, exported).filter(F.col("kept") & F.col("day").isin(list(days)))


def stop_summary_from_kept(kept: DataFrame, by=()) -> DataFrame:
    return kept.groupBy("event_key", *by).agg(exact_sum("seconds").alias("stop_s"))


def stop_summary(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Total kept stop seconds per event key (undated stops under 'NaT_…')."""
    return stop_summary_from_kept(kept_stop_rows(stops, cfg))


def stops_by_reason_from_kept(kept: DataFrame) -> DataFrame:
    return kept.groupBy("event_key", "reason").agg(exact_sum("seconds").alias("stop_s"))


def stops_by_reason(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kept stop seconds per (event key, case-sensitive trimmed reason)."""
    return stops_by_reason_from_kept(kept_stop_rows(stops, cfg))


def stop_hours_by_key(kept: DataFrame) -> DataFrame:
    """Per event key: total seconds and a reason → rounded hours map.

    Reasons are summed first (map-side combined), so the second grouping
    sees at most one row per key and reason, whatever the skew of a key.
    """
    by_reason = stops_by_reason_from_kept(kept)
    return by_reason.groupBy("event_key").agg(
        exact_sum("stop_s").alias("stop_s"),
        F.map_from_entries(F.collect_list(F.struct(
            F.col("reason"), to_hours_2dp("stop_s")))).alias("reason_h"),
    )


def stop_rejects(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stop rows dropped as too long, or never joinable because the date is unreadable."""
    columns = ("start", "machine", "recipe", "seconds", "message", "exported_at")
    trimmed = stops.select(*columns, trim_text("start").alias("_start"))
    parts = trimmed.select(*columns, *[v.alias(k) for k, v in stamp_part_columns("_start").items()])
    day, _ = stop_start_from_parts("_date_part", "_hh", "_mm", "_ss")
    reason = (F.when(to_number("seconds") >= cfg.max_stop_s, F.lit("too_long"))
              .when(day.isNull(), F.lit("no_date")))
    return computed_once(parts, {**{c: F.col(c) for c in columns}, "reason": reason}).filter(F.col("reason").isNotNull())


# Reference SQL (DuckDB) of stop_summary and stops_by_reason, for tests.
STOP_SUMMARY_SQL = f"""WITH {sqlf.stop_kept_cte()}
SELECT {sqlf.event_key('day', 'machine', 'recipe')} AS event_key, sum(seconds) AS stop_s
FROM stop_kept GROUP BY 1"""

STOPS_BY_REASON_SQL = f"""WITH {sqlf.stop_kept_cte()}
SELECT {sqlf.event_key('day', 'machine', 'recipe')} AS event_key, reason, sum(seconds) AS stop_s
FROM stop_kept GROUP BY 1, 2"""

STOP_ROWS_TYPED_SQL = f"WITH {sqlf.stop_typed_cte()}\nSELECT * FROM stop_typed"

STOP_REJECTS_SQL = f"""SELECT start, machine, recipe, seconds, message, exported_at,
  CASE WHEN {sqlf.num('seconds')} >= 23400 THEN 'too_long' ELSE 'no_date' END AS reason
FROM stop_log WHERE {sqlf.num('seconds')} >= 23400 OR {sqlf.stop_day('start')} IS NULL"""
