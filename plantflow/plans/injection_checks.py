"""Checks and summaries of the operators' injection log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions import sql_fragments as sqlf
from plantflow.functions.dates import dmy_or_ymd, month_start
from plantflow.functions.keys import log_part_token
from plantflow.functions.text import trim_text
from plantflow.operators.enrichment import lots_enriched
from plantflow.operators.lots import OEE_MEASURES
from plantflow.operators.injection import attach_lots, group_log, injection_rows_typed
from plantflow.plans import rosters
from plantflow.sources.feeds import Feeds


def _typed(feeds: Feeds) -> DataFrame:
    return injection_rows_typed(feeds.injection, feeds.roster)


def _unified(feeds: Feeds, cfg: PlantConfig) -> DataFrame:
    enriched = lots_enriched(feeds.lots, feeds.stops, feeds.standards, cfg, None, OEE_MEASURES, reasons=False)
    return attach_lots(group_log(_typed(feeds)), enriched)


def _rate(rejects, qty):
    den = qty + rejects
    return F.when(den != 0, rejects / den)


def injection_stage_counts(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows after the grouping and after the join to lots: the run's progress check."""
    grouped = group_log(_typed(feeds))
    enriched = lots_enriched(feeds.lots, feeds.stops, feeds.standards, cfg, None, OEE_MEASURES, reasons=False)
    joined = attach_lots(grouped, enriched)
    a = grouped.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("grouped").alias("stage"), "rows")
    b = joined.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("joined").alias("stage"), "rows")
    return a.unionByName(b)


def injection_without_lot(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    return (_unified(feeds, cfg).filter(F.col("event_key").isNull())
            .select("injection_key", "day", "machine", "logged_qty", "first_row_no"))


def injection_lots_without_log(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    inj = feeds.roster.filter(F.col("kind") == "injection")
    lots = rosters.only_machines(lots_enriched(feeds.lots, feeds.stops, feeds.standards, cfg, None, OEE_MEASURES, reasons=False), inj)
    keys = group_log(_typed(feeds)).select("injection_key")
    return (lots.join(keys, "injection_key", "left_anti")
            .select("event_key", "day", "machine", "part_code", "injection_key", "qty"))


def double_counted_injection(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    g = (_unified(feeds, cfg).groupBy("injection_key")
         .agg(F.count(F.lit(1)).alias("lot_rows"), F.first("logged_qty").alias("logged_qty")))
    return (g.filter(F.col("lot_rows") >= 2)
            .withColumn("counted_qty", F.col("logged_qty") * F.col("lot_rows")))


def operator_output(feeds: Feeds) -> DataFrame:
    t = _typed(feeds).filter(F.col("day").isNotNull()).withColumn("operator", trim_text("operator_id"))
    g = (t.filter(F.col("operator") != "").withColumn("month", month_start("day"))
         .groupBy("operator", "month")
         .agg(F.count(F.lit(1)).alias("entries"), F.sum("logged_qty").alias("logged_qty"),
              F.sum("rejects").alias("rejects"), F.sum("shots").alias("shots")))
    return g.withColumn("reject_rate", _rate(F.col("rejects"), F.col("logged_qty")))


def reject_rate_by_part(feeds: Feeds) -> DataFrame:
    t = _typed(feeds).filter(F.col("day").isNotNull())
    g = (t.withColumn("part", log_part_token("part_name")).withColumn("month", month_start("day"))
         .groupBy("part", "month")
         .agg(F.count(F.lit(1)).alias("entries"), F.sum("logged_qty").alias("logged_qty"),
              F.sum("rejects").alias("rejects")))
    return g.withColumn("reject_rate", _rate(F.col("rejects"), F.col("logged_qty")))


def shots_vs_logged(feeds: Feeds) -> DataFrame:
    g = (_typed(feeds).filter(F.col("injection_key").isNotNull()).groupBy("injection_key")
         .agg(F.count(F.lit(1)).alias("entries"),
              F.sum(F.col("shots") * F.col("cavities")).alias("expected"),
              F.sum("logged_qty").alias("logged_qty"), F.sum("rejects").alias("rejects")))
    return g.withColumn("gap", F.col("expected") - F.col("logged_qty") - F.col("rejects"))


def shift_output(feeds: Feeds) -> DataFrame:
    t = _typed(feeds).filter(F.col("day").isNotNull())
    return (t.withColumn("shift", trim_text("shift")).withColumn("month", month_start("day"))
            .groupBy("machine", "shift", "month")
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("logged_qty").alias("logged_qty"),
                 F.sum("rejects").alias("rejects")))


def injection_rejects(feeds: Feeds) -> DataFrame:
    """Log entries whose date cannot be read, raw texts unchanged."""
    return (feeds.injection.filter(dmy_or_ymd("day").isNull())
            .select("row_no", "entered_at", "day", "machine", "part_name"))


def duplicate_injection_entries(feeds: Feeds) -> DataFrame:
    content = [c for c in feeds.injection.columns if c != "row_no"]
    g = feeds.injection.groupBy(*content).agg(
        F.count(F.lit(1)).alias("copies"), F.min("row_no").alias("first_row_no"),
        F.array_sort(F.collect_list("row_no")).alias("row_nos"))
    return g.filter(F.col("copies") >= 2).select("first_row_no", "copies", "row_nos")


# Reference SQL (DuckDB) of the log checks, for tests.
_RATE = "CASE WHEN sum(logged_qty) + sum(rejects) <> 0 THEN sum(rejects) / (sum(logged_qty) + sum(rejects)) END"

OPERATOR_OUTPUT_SQL = f"""WITH {sqlf.log_typed_cte()}
SELECT {sqlf.trim('operator_id')} AS operator, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS entries,
  sum(logged_qty) AS logged_qty, sum(rejects) AS rejects, sum(shots) AS shots, {_RATE} AS reject_rate
FROM log_rows WHERE day IS NOT NULL AND {sqlf.trim('operator_id')} <> '' GROUP BY 1, 2"""

REJECT_RATE_BY_PART_SQL = f"""WITH {sqlf.log_typed_cte()}
SELECT replace({sqlf.trim('part_name')}, ' ', '') AS part, CAST(date_trunc('month', day) AS DATE) AS month,
  count(*) AS entries, sum(logged_qty) AS logged_qty, sum(rejects) AS rejects, {_RATE} AS reject_rate
FROM log_rows WHERE day IS NOT NULL GROUP BY 1, 2"""

SHOTS_VS_LOGGED_SQL = f"""WITH {sqlf.log_typed_cte()}
SELECT injection_key, count(*) AS entries, sum(shots * cavities) AS expected, sum(logged_qty) AS logged_qty,
  sum(rejects) AS rejects, sum(shots * cavities) - sum(logged_qty) - sum(rejects) AS gap
FROM log_rows WHERE injection_key IS NOT NULL GROUP BY 1"""

SHIFT_OUTPUT_SQL = f"""WITH {sqlf.log_typed_cte()}
SELECT machine, {sqlf.trim('shift')} AS shift, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS entries,
  sum(logged_qty) AS logged_qty, sum(rejects) AS rejects
FROM log_rows WHERE day IS NOT NULL GROUP BY 1, 2, 3"""

INJECTION_REJECTS_SQL = f"""SELECT row_no, entered_at, day, machine, part_name FROM injection_log
WHERE {sqlf.dmy_or_ymd('day')} IS NULL"""

_UNIFIED = f"""{sqlf.enriched_cte()},
{sqlf.injection_unified_cte()}"""

INJECTION_STAGE_COUNTS_SQL = f"""WITH {_UNIFIED}
SELECT 'grouped' AS stage, count(*) AS rows FROM log_grouped
UNION ALL SELECT 'joined', count(*) FROM unified"""

INJECTION_WITHOUT_LOT_SQL = f"""WITH {_UNIFIED},
first_row AS (SELECT injection_key, min(row_no) AS first_row_no FROM log_keyed GROUP BY 1)
SELECT g.injection_key, g.day, g.machine, g.logged_qty, f.first_row_no
FROM log_grouped g JOIN first_row f ON f.injection_key = g.injection_key
WHERE g.injection_key NOT IN (SELECT injection_key FROM enriched)"""

INJECTION_LOTS_WITHOUT_LOG_SQL = f"""WITH {_UNIFIED}
SELECT event_key, day, machine, part_code, injection_key, qty FROM enriched
WHERE machine IN (SELECT machine FROM machine_roster WHERE kind = 'injection')
  AND injection_key NOT IN (SELECT injection_key FROM log_grouped)"""

DOUBLE_COUNTED_INJECTION_SQL = f"""WITH {_UNIFIED}
SELECT injection_key, count(*) AS lot_rows, min(logged_qty) AS logged_qty, min(logged_qty) * count(*) AS counted_qty
FROM unified GROUP BY 1 HAVING count(*) >= 2"""
