"""Named queries: each takes a SparkSession and the folder that holds the feeds.

The folder contains ``lot_log``, ``stop_log``, ``part_standards``,
``injection_log`` and ``machine_roster`` as Parquet.  Every function
returns a lazy DataFrame over the whole feeds.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plantflow.config import DEFAULT_CONFIG
from plantflow.operators import downtime, enrichment, graph, injection, lots as lot_ops, outages, standards as std_ops, stops as stop_ops
from plantflow.plans import (
    alerts, archive, detail, detail_versions as versions, facts, injection_checks, products, profiling, recovery,
    restatements, standards_update, stop_lot_checks,
)
from plantflow.sources.feeds import load_feeds
from plantflow.sources.quarantine import write_batch
from plantflow.sources.workspace import run_dir, shared_dir

CFG = DEFAULT_CONFIG
# First and last production date of the plant history the calendar-fill query covers.
DATA_SPAN = (date(2025, 3, 3), date(2026, 2, 27))
# Date range the backfill job recomputes.
BACKFILL = (date(2026, 1, 5), date(2026, 1, 30))


def lot_summary(spark: SparkSession, base: str) -> DataFrame:
    return lot_ops.lot_summary(load_feeds(spark, base).lots, CFG)


def stop_summary(spark: SparkSession, base: str) -> DataFrame:
    return stop_ops.stop_summary(load_feeds(spark, base).stops, CFG)


def stops_by_reason(spark: SparkSession, base: str) -> DataFrame:
    return stop_ops.stops_by_reason(load_feeds(spark, base).stops, CFG)


def lots_enriched(spark: SparkSession, base: str) -> DataFrame:
    f = load_feeds(spark, base)
    return enrichment.lots_enriched(f.lots, f.stops, f.standards, CFG)


def injection_unified(spark: SparkSession, base: str) -> DataFrame:
    f = load_feeds(spark, base)
    enriched = enrichment.lots_enriched(f.lots, f.stops, f.standards, CFG, None, lot_ops.OEE_MEASURES, reasons=False)
    return injection.injection_unified(f.injection, f.roster, enriched)


def injection_unified_as_written(spark: SparkSession, base: str) -> DataFrame:
    f = load_feeds(spark, base)
    enriched = enrichment.lots_enriched(f.lots, f.stops, f.standards, CFG, None, lot_ops.OEE_MEASURES, reasons=False)
    return injection.injection_unified_as_written(f.injection, f.roster, enriched).select(
        *injection.AS_WRITTEN_COLUMNS)


def standards_first(spark: SparkSession, base: str) -> DataFrame:
    return std_ops.standards_first(load_feeds(spark, base).standards)


def standards_typed(spark: SparkSession, base: str) -> DataFrame:
    return std_ops.standards_typed(load_feeds(spark, base).standards)


def standards_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return std_ops.standards_conflicts(load_feeds(spark, base).standards)


def lot_rows_typed(spark: SparkSession, base: str) -> DataFrame:
    return lot_ops.lot_rows_typed(load_feeds(spark, base).lots, CFG)


def stop_rows_typed(spark: SparkSession, base: str) -> DataFrame:
    return stop_ops.stop_rows_typed(load_feeds(spark, base).stops, CFG)


def injection_rows_typed(spark: SparkSession, base: str) -> DataFrame:
    f = load_feeds(spark, base)
    return injection.injection_rows_typed(f.injection, f.roster).select(
        "row_no", "entered_at", "day", "machine", "part_name", "operator_id",
        "rejects", "shots", "cavities", "logged_qty", "logged_qty_real", "injection_key")


# Rows that the rules drop, stored in quarantine tables of a new folder.

def lot_rejects(spark: SparkSession, base: str) -> DataFrame:
    return recovery.quarantine_lots(load_feeds(spark, base).lots, run_dir(spark, "quarantine"), "all", CFG)


def stop_rejects(spark: SparkSession, base: str) -> DataFrame:
    return write_batch(stop_ops.stop_rejects(load_feeds(spark, base).stops, CFG), run_dir(spark, "quarantine"), "all")


def rejected_lot_recovery(spark: SparkSession, base: str) -> DataFrame:
    lots, quarantine = load_feeds(spark, base).lots, run_dir(spark, "quarantine")
    recovery.quarantine_lots(lots, quarantine, "all", CFG)
    return recovery.recover_lots(lots, quarantine, "all", CFG)


def capped_process_time(spark: SparkSession, base: str) -> DataFrame:
    return lot_ops.capped_process_time(load_feeds(spark, base).lots, CFG)


# Downtime analytics.

def downtime_by_reason(spark: SparkSession, base: str) -> DataFrame:
    return downtime.downtime_by_reason(load_feeds(spark, base).stops, CFG)


def top_downtime_reasons(spark: SparkSession, base: str) -> DataFrame:
    return downtime.top_downtime_reasons(load_feeds(spark, base).stops, CFG)


def stop_duration_histogram(spark: SparkSession, base: str) -> DataFrame:
    return downtime.stop_duration_histogram(load_feeds(spark, base).stops, CFG)


def reason_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    return downtime.reason_monthly_trend(load_feeds(spark, base).stops, CFG)


def reason_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return downtime.reason_vocabulary(load_feeds(spark, base).stops, CFG)


def approx_stop_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return downtime.approx_stop_quantiles(load_feeds(spark, base).stops, CFG)


def mtbf_mttr(spark: SparkSession, base: str) -> DataFrame:
    f = load_feeds(spark, base)
    return stop_lot_checks.mtbf_mttr(f.stops, f.lots, CFG)


def orphan_stops(spark: SparkSession, base: str) -> DataFrame:
    f = load_feeds(spark, base)
    return stop_lot_checks.orphan_stops(f.stops, f.lots, CFG)


def approx_net_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return stop_lot_checks.approx_net_time_quantiles(load_feeds(spark, base).lots, CFG)


def approx_distinct_parts(spark: SparkSession, base: str) -> DataFrame:
    return stop_lot_checks.approx_distinct_parts(load_feeds(spark, base).lots, CFG)


def machine_outages(spark: SparkSession, base: str) -> DataFrame:
    return outages.machine_outages(load_feeds(spark, base).stops, CFG)


def hourly_standstill(spark: SparkSession, base: str) -> DataFrame:
    return outages.hourly_standstill(load_feeds(spark, base).stops, CFG)


# OEE over the whole history.

def oee_restatements(spark: SparkSession, base: str) -> DataFrame:
    return restatements.oee_restatements(load_feeds(spark, base), CFG)


def oee_loss_waterfall(spark: SparkSession, base: str) -> DataFrame:
    return products.oee_loss_waterfall(load_feeds(spark, base), CFG)


def oee_alerts(spark: SparkSession, base: str) -> DataFrame:
    return alerts.oee_alerts(load_feeds(spark, base), CFG)


# Detail table and standards.

def machine_history(spark: SparkSession, base: str) -> DataFrame:
    return detail.machine_history(load_feeds(spark, base), CFG)


def part_runs(spark: SparkSession, base: str) -> DataFrame:
    return detail.part_runs(load_feeds(spark, base), CFG)


def changeovers(spark: SparkSession, base: str) -> DataFrame:
    return detail.changeovers(load_feeds(spark, base), CFG)


def setup_losses(spark: SparkSession, base: str) -> DataFrame:
    return detail.setup_losses(load_feeds(spark, base), CFG)


def lots_without_standard(spark: SparkSession, base: str) -> DataFrame:
    return detail.lots_without_standard(load_feeds(spark, base), CFG)


def standard_proposals(spark: SparkSession, base: str) -> DataFrame:
    return detail.standard_proposals(load_feeds(spark, base), CFG)


def standards_impact(spark: SparkSession, base: str) -> DataFrame:
    return standards_update.standards_impact(load_feeds(spark, base), CFG)


def standards_unused(spark: SparkSession, base: str) -> DataFrame:
    return detail.standards_unused(load_feeds(spark, base), CFG)


def effective_rate_vs_standard(spark: SparkSession, base: str) -> DataFrame:
    return detail.effective_rate_vs_standard(load_feeds(spark, base), CFG)


def product_monthly_output(spark: SparkSession, base: str) -> DataFrame:
    shared_dir(spark)
    return products.product_monthly_output(load_feeds(spark, base), CFG)


def plant_daily_facts(spark: SparkSession, base: str) -> DataFrame:
    return facts.publish_daily_facts(load_feeds(spark, base), f"{run_dir(spark, 'plant')}/daily_facts", CFG)


# Injection log.

def injection_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return products.injection_reconciliation(load_feeds(spark, base), CFG)


def injection_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    return injection_checks.injection_stage_counts(load_feeds(spark, base), CFG)


def injection_without_lot(spark: SparkSession, base: str) -> DataFrame:
    return injection_checks.injection_without_lot(load_feeds(spark, base), CFG)


def injection_lots_without_log(spark: SparkSession, base: str) -> DataFrame:
    return injection_checks.injection_lots_without_log(load_feeds(spark, base), CFG)


def double_counted_injection(spark: SparkSession, base: str) -> DataFrame:
    return injection_checks.double_counted_injection(load_feeds(spark, base), CFG)


def operator_output(spark: SparkSession, base: str) -> DataFrame:
    return injection_checks.operator_output(load_feeds(spark, base))


def reject_rate_by_part(spark: SparkSession, base: str) -> DataFrame:
    return injection_checks.reject_rate_by_part(load_feeds(spark, base))


def shots_vs_logged(spark: SparkSession, base: str) -> DataFrame:
    return injection_checks.shots_vs_logged(load_feeds(spark, base))


def shift_output(spark: SparkSession, base: str) -> DataFrame:
    return injection_checks.shift_output(load_feeds(spark, base))


def injection_rejects(spark: SparkSession, base: str) -> DataFrame:
    return write_batch(injection_checks.injection_rejects(load_feeds(spark, base)), run_dir(spark, "quarantine"), "all")


def duplicate_injection_entries(spark: SparkSession, base: str) -> DataFrame:
    return injection_checks.duplicate_injection_entries(load_feeds(spark, base))


# Data quality of the raw feeds.

def table_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.table_profile(load_feeds(spark, base))


def unparseable_cells(spark: SparkSession, base: str) -> DataFrame:
    return profiling.unparseable_cells(load_feeds(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return profiling.late_arrivals(load_feeds(spark, base))


def machine_spellings(spark: SparkSession, base: str) -> DataFrame:
    return profiling.machine_spellings(load_feeds(spark, base))


def duplicate_lot_rows(spark: SparkSession, base: str) -> DataFrame:
    return profiling.duplicate_rows(load_feeds(spark, base).lots)


def duplicate_stop_rows(spark: SparkSession, base: str) -> DataFrame:
    return profiling.duplicate_rows(load_feeds(spark, base).stops)


def standard_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    return profiling.standard_key_collisions(load_feeds(spark, base))


# Publishing.


def report_archive(spark: SparkSession, base: str) -> DataFrame:
    return archive.archive_reports(load_feeds(spark, base), run_dir(spark, "archive"), *DATA_SPAN, CFG)


def detail_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every past state of the lot events' totals, built up from the exports in a new folder."""
    f = load_feeds(spark, base)
    return versions.version_backlog(f.lots, f.stops, run_dir(spark, "versions"), CFG)


def part_identity_components(spark: SparkSession, base: str) -> DataFrame:
    shared_dir(spark)
    return graph.part_identity_components(load_feeds(spark, base).standards)
