"""How late exports changed figures that the daily report had already shown.

The report shows a business day until a later one takes its place.  Each lot and stop is dated by its export time,
so one pass over the feeds gives both versions of every machine-day: `shown` holds the rows exported while the day
was still in the report, `final` holds all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions.text import col_of
from plantflow.operators.enrichment import enrich_groups, with_rate_numbers
from plantflow.operators.lots import GROUP_KEYS, OEE_MEASURES, kept_lot_rows, lot_summary_from_kept
from plantflow.operators.oee import oee_measures, rollup
from plantflow.operators.stops import kept_stop_rows, stop_summary_from_kept
from plantflow.plans import rosters
from plantflow.sources.feeds import Feeds


def business_day_after(day, n: int) -> Column:
    """The n-th Monday-to-Friday date after a date."""
    d = col_of(day)
    weekday = F.weekday(d)
    from_friday = F.greatest(weekday - 4, F.lit(0))  # a weekend counts from its Friday
    weekends = F.floor((F.least(weekday, F.lit(4)) + n) / 5).cast("int")
    return F.date_add(d, F.lit(n) + 2 * weekends - from_friday)


def shown_until(day, cfg: PlantConfig = DEFAULT_CONFIG) -> Column:
    """When the daily report drops a business day: the cutoff hour, as many business days later as it shows."""
    return business_day_after(day, cfg.daily_days).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(cfg.cutoff_hour))


def _versions(rows: DataFrame, cfg: PlantConfig) -> DataFrame:
    """Every row as part of the final figures, and of the shown ones if it was exported in time."""
    in_time = F.col("exported_at") < shown_until("day", cfg)
    versions = F.when(in_time, F.array(F.lit("final"), F.lit("shown"))).otherwise(F.array(F.lit("final")))
    return rows.withColumn("version", F.explode(versions))


def oee_restatements(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each reported machine's business days: quantity, stop hours and OEE as last shown and as they are now.

    The shown values are null if no lot had been exported by then.  Standards have no history and are taken as
    they are.  `late_lots` counts the kept lot rows that came too late for the report.
    """
    machines = rosters.general_reported(feeds.roster, cfg)
    business = F.weekday("day") < 5
    lots = _versions(rosters.only_machines(kept_lot_rows(feeds.lots, cfg, OEE_MEASURES, exported=True), machines).filter(business), cfg)
    stops = _versions(kept_stop_rows(feeds.stops, cfg, exported=True).filter(business), cfg)
    by = ("version",)
    counts = lots.groupBy(*GROUP_KEYS).agg((F.count(F.when(F.col("version") == "final", 1)) - F.count(F.when(F.col("version") == "shown", 1))).alias("late"))
    counts = counts.groupBy("machine", "day").agg(F.sum("late").alias("late_lots"))
    detail = enrich_groups(lot_summary_from_kept(lots, cfg, by), stop_summary_from_kept(stops, by), feeds.standards, by)
    days = oee_measures(rollup(with_rate_numbers(detail), ["machine", "day", *by]), cfg)

    def of(version: str, column: str) -> Column:
        return F.max(F.when(F.col("version") == version, F.col(column))).alias(f"{version}_{column}")

    both = days.groupBy("machine", "day").agg(*[of(v, c) for c in ("qty", "stop_h", "oee") for v in ("shown", "final")])
    return both.join(counts, ["machine", "day"])
