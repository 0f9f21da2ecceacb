"""Sensor lots: typing, the keep rule, the per-group summary and its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions.dates import may_name_day, strict_dmy
from plantflow.functions.keys import event_key, trimmed_event_key
from plantflow.functions.numbers import exact_sum, parse_number, to_number
from plantflow.functions.text import computed_once, trim_text
from plantflow.sources.feeds import LOT_MEASURES
from plantflow.functions import sql_fragments as sqlf

GROUP_KEYS = ("day", "machine", "part_code")
# The measures the OEE figures use; the keep rule needs qty and net_s.
OEE_MEASURES = ("qty", "net_s", "process_s")
KEEP_MEASURES = ("qty", "net_s")


def _with_keep_measures(measures) -> tuple:
    return tuple(m for m in LOT_MEASURES if m in set(measures) | set(KEEP_MEASURES))


def present_measures(df: DataFrame) -> list:
    return [m for m in LOT_MEASURES if m in df.columns]


def lot_rows_typed(lots: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG, measures=LOT_MEASURES,
                   exported: bool = True) -> DataFrame:
    """Every lot row typed: strict d/M/yyyy day, trimmed names, numeric measures, keep flag.

    Cells are trimmed in a first projection and parsed in a second, so each
    is trimmed once.  ``measures`` limits parsing to the measures a job
    needs (qty and net_s are always parsed for the keep rule): the typing
    is computed once per row behind a generator, which also means unused
    columns are not pruned away automatically.  ``exported=False`` leaves out
    the export time, which few jobs read.
    """
    measures = _with_keep_measures(measures)
    text = ("day", "machine", "part_code", *measures)
    stamp = ("exported_at",) if exported else ()
    trimmed = lots.select(*[trim_text(c).alias(c) for c in text], *stamp)
    typed = trimmed.select(
        strict_dmy("day", trimmed=True).alias("day"),
        "machine", "part_code",
        *[parse_number(F.col(m)).alias(m) for m in measures],
        *stamp,
    )
    return computed_once(typed, {
        **{c: F.col(c) for c in typed.columns},
        "event_key": F.when(F.col("day").isNotNull(), trimmed_event_key("day", "machine", "part_code")),
        "kept": (F.col("qty") > 0) & (F.col("net_s") > cfg.min_net_s) & F.col("day").isNotNull(),
    })


def kept_lot_rows(lots: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG, measures=LOT_MEASURES,
                  days=None, exported: bool = False) -> DataFrame:
    """Typed rows the summary keeps; rows of other days than ``days`` are dropped before they are parsed."""
    if days is None:
        return lot_rows_typed(lots, cfg, measures, exported).filter("kept")
    near = lots.filter(may_name_day("day", days))
    return lot_rows_typed(near, cfg, measures, exported).filter(F.col("kept") & F.col("day").isin(list(days)))


def lot_group_sums(kept: DataFrame, by=()) -> DataFrame:
    """Sum every measure present per (day, machine, part_code), before the process-time cap."""
    return kept.groupBy(*GROUP_KEYS, *by).agg(*[exact_sum(m).alias(m) for m in present_measures(kept)])


def capped_lot_groups(sums: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG, by=()) -> DataFrame:
    """Summed lot groups with their event key and the process time capped."""
    return sums.select(
        event_key("day", "machine", "part_code").alias("event_key"),
        *GROUP_KEYS, *by,
        *[F.least(F.col(m), F.lit(cfg.process_cap_s)).alias(m) if m == "process_s" else F.col(m)
          for m in present_measures(sums)],
    )


def lot_summary_from_kept(kept: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG, by=()) -> DataFrame:
    """One row per lot group, and per value of the further columns in ``by``."""
    return capped_lot_groups(lot_group_sums(kept, by), cfg, by)


def lot_summary(lots: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per kept (day, machine, part_code): event key, summed measures, capped process time."""
    return lot_summary_from_kept(kept_lot_rows(lots, cfg), cfg)


def capped_process_time(lots: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lot groups whose summed process time exceeds the cap, with the hours cut."""
    sums = lot_group_sums(kept_lot_rows(lots, cfg))
    cap = F.lit(cfg.process_cap_s)
    return (sums.filter(F.col("process_s") > cap)
            .select(*GROUP_KEYS,
                    F.col("process_s").alias("raw_process_s"),
                    cap.alias("process_s"),
                    ((F.col("process_s") - cap) / F.lit(3600.0)).alias("cut_h")))


def lot_rejects(lots: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw lot rows the summary drops, with the first rule each fails (qty, net_time, day)."""
    raw_cols = [c for c in lots.columns]
    qty = to_number("qty")
    net = to_number("net_s")
    day = strict_dmy("day")
    reason = (F.when(~(qty > 0), F.lit("qty"))
              .when(~(net > cfg.min_net_s), F.lit("net_time"))
              .when(day.isNull(), F.lit("day")))
    return lots.select(*raw_cols, reason.alias("reason")).filter(F.col("reason").isNotNull())


# Reference SQL (DuckDB) of lot_summary, for tests.
LOT_SUMMARY_SQL = f"WITH {sqlf.lot_summary_cte()}\nSELECT * FROM lot_summary"

LOT_ROWS_TYPED_SQL = f"""SELECT day, machine, part_code, qty, net_s, process_s, planned_stops, unplanned_stops,
  short_stops, setup, exported_at,
  CASE WHEN day IS NOT NULL THEN {sqlf.event_key('day', 'machine', 'part_code')} END AS event_key,
  (qty > 0 AND net_s > 0 AND day IS NOT NULL) AS kept
FROM (SELECT {sqlf.strict_dmy('day')} AS day, {sqlf.trim('machine')} AS machine, {sqlf.trim('part_code')} AS part_code,
        {', '.join(f"{sqlf.num(m)} AS {m}" for m in sqlf.LOT_MEASURES)}, exported_at FROM lot_log)"""

LOT_REJECTS_SQL = f"""SELECT day, machine, part_code, qty, net_s, process_s, planned_stops, unplanned_stops,
  short_stops, setup, exported_at,
  CASE WHEN NOT ({sqlf.num('qty')} > 0) THEN 'qty' WHEN NOT ({sqlf.num('net_s')} > 0) THEN 'net_time'
       WHEN {sqlf.strict_dmy('day')} IS NULL THEN 'day' END AS reason
FROM lot_log
WHERE NOT ({sqlf.num('qty')} > 0 AND {sqlf.num('net_s')} > 0 AND {sqlf.strict_dmy('day')} IS NOT NULL)"""

CAPPED_PROCESS_TIME_SQL = f"""WITH lt AS (
  SELECT {sqlf.strict_dmy('day')} AS day, {sqlf.trim('machine')} AS machine, {sqlf.trim('part_code')} AS part_code,
    {sqlf.num('qty')} AS qty, {sqlf.num('net_s')} AS net_s, {sqlf.num('process_s')} AS process_s FROM lot_log)
SELECT day, machine, part_code, sum(process_s) AS raw_process_s, 32400.0 AS process_s,
  (sum(process_s) - 32400.0) / 3600.0 AS cut_h
FROM lt WHERE qty > 0 AND net_s > 0 AND day IS NOT NULL
GROUP BY day, machine, part_code HAVING sum(process_s) > 32400.0"""
