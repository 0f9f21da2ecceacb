"""The archive of published reports: every tab as it stood on the evening of each business day.

A run replaces the tabs of the one before, so past reports are rebuilt from the feeds.  A production day stands in the
reports of a few business days only, and a row exported in time for one of these runs is seen by all later ones.  One pass
over the feeds therefore sums each lot and its stops for all of these runs side by side, in one row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions.numbers import exact_sum, to_comma_number, to_hours_2dp
from plantflow.functions.text import col_of
from plantflow.operators.enrichment import enrich_groups, with_rate_numbers
from plantflow.operators.injection import attach_lots, group_log, injection_rows_typed
from plantflow.operators.lots import GROUP_KEYS, KEEP_MEASURES, OEE_MEASURES, capped_lot_groups, kept_lot_rows
from plantflow.operators.oee import MEASURE_COLUMNS, fill_report_grid, oee_measures, rollup
from plantflow.operators.reports import metric_cells
from plantflow.operators.stops import kept_stop_rows
from plantflow.plans import rosters
from plantflow.plans.restatements import business_day_after
from plantflow.sources.feeds import Feeds
from plantflow.sources.sinks import write_partitions
from plantflow.sources.workspace import written

BY = ("run_day",)
ARCHIVE_COLUMNS = ("run_day", "report", "machine", "day", *MEASURE_COLUMNS)
#: Hour of the evening run, after the cutoff hour.
RUN_HOUR = 18


def business_day_before(day, n: int) -> Column:
    """The n-th Monday-to-Friday date before a Monday-to-Friday date."""
    d = col_of(day)
    weekends = F.floor((F.lit(n + 4) - F.weekday(d)) / 5).cast("int")
    return F.date_sub(d, F.lit(n) + 2 * weekends)


def _run_time(run_day) -> Column:
    return col_of(run_day).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(RUN_HOUR))


def _seen_by_runs(rows: DataFrame, seen_at: str, first: date, last: date, cfg: PlantConfig) -> DataFrame:
    """Each row once for every run that reports its day and came after the row's export."""
    runs = F.array(*[business_day_after("day", n) for n in range(cfg.weekly_days)])
    seen = F.filter(runs, lambda r: r.between(F.lit(first), F.lit(last)) & (F.col(seen_at) < _run_time(r)))
    return rows.filter(F.weekday("day") < 5).withColumn("run_day", F.explode(seen))


def _in_reports(rows: DataFrame, seen_at: str, first: date, last: date, cfg: PlantConfig) -> DataFrame:
    """The rows that some run reports; ``missed`` counts the runs that report their day but came before their export."""
    before = F.to_date(F.col(seen_at) - F.make_dt_interval(hours=F.lit(RUN_HOUR)))  # runs up to this date missed the row
    missed = sum((business_day_after("day", n) <= before).cast("int") for n in range(cfg.weekly_days))
    near = (F.weekday("day") < 5) & (F.col("day") <= F.lit(last)) & (business_day_after("day", cfg.weekly_days - 1) >= F.lit(first))
    return rows.filter(near).withColumn("missed", missed).filter(F.col("missed") < cfg.weekly_days)


def _detail(feeds: Feeds, first: date, last: date, cfg: PlantConfig) -> DataFrame:
    """The detail table's rows with their sums as each run saw them: ``qty_0`` in the first run that reports the day, and so on."""
    def seen(column: str) -> list[Column]:
        return [exact_sum(F.when(F.col("missed") <= n, F.col(column))).alias(f"{column}_{n}") for n in range(cfg.weekly_days)]

    lots = _in_reports(kept_lot_rows(feeds.lots, cfg, OEE_MEASURES, exported=True), "exported_at", first, last, cfg)
    groups = lots.groupBy(*GROUP_KEYS).agg(*[c for m in OEE_MEASURES for c in seen(m)])
    stops = _in_reports(kept_stop_rows(feeds.stops, cfg, exported=True), "exported_at", first, last, cfg)
    totals = stops.groupBy("event_key").agg(exact_sum("seconds").alias("stop_s"), *seen("seconds"))
    sums = [f"{m}_{n}" for m in (*OEE_MEASURES, "seconds") for n in range(cfg.weekly_days)]
    keyed = capped_lot_groups(groups, cfg, [c for c in groups.columns if c not in GROUP_KEYS])
    return with_rate_numbers(enrich_groups(keyed, totals, feeds.standards, carried=sums)).drop("reason_h", "stop_h")


def _per_run(detail: DataFrame, first: date, last: date, cfg: PlantConfig) -> DataFrame:
    """One detail row for each run that saw any of the lot."""
    measures = (*OEE_MEASURES, "seconds")
    runs = F.array(*[F.struct(F.lit(n).alias("n"), *[F.col(f"{m}_{n}").alias(m) for m in measures]) for n in range(cfg.weekly_days)])
    rows = detail.select("event_key", "day", "machine", "part_code", "gph", "mul", "gph_n", "mul_n", "injection_key", F.inline(runs))
    return (rows.filter(F.col("qty").isNotNull())
            .withColumns({"run_day": business_day_after("day", F.col("n")), "process_s": F.least("process_s", F.lit(cfg.process_cap_s)),
                          "stop_h": to_hours_2dp("seconds")})
            .filter(F.col("run_day").between(F.lit(first), F.lit(last))).drop("n", "seconds"))


def _measured(feeds: Feeds, first: date, last: date, cfg: PlantConfig) -> DataFrame:
    """OEE per run, machine and day: from the lots, and for injection machines from the operators' log."""
    detail = written(_detail(feeds, first, last, cfg), "archive-detail")
    reported = rosters.only_machines(detail, rosters.general_reported(feeds.roster, cfg))
    general = rollup(_per_run(reported, first, last, cfg), ["machine", "day", *BY])

    run_key = F.struct("run_day", "injection_key")
    log = _seen_by_runs(injection_rows_typed(feeds.injection, feeds.roster).filter("day is not null"), "entered_at", first, last, cfg)
    grouped = rosters.only_machines(group_log(log.withColumn("injection_key", run_key)), rosters.injection_reported(feeds.roster, cfg))
    entries = (attach_lots(grouped, _per_run(detail, first, last, cfg).withColumn("injection_key", run_key)).withColumn("run_day", F.col("injection_key.run_day"))
               .withColumns({"gph_n": to_comma_number("gph"), "mul_n": to_comma_number("mul")}))
    injection = rollup(entries, ["machine", "day", *BY], qty_col="logged_qty")
    return oee_measures(general.unionByName(injection), cfg)


def _machines_with_history(feeds: Feeds, runs: DataFrame, cfg: PlantConfig) -> DataFrame:
    """The machines that each run knew any production of, on whatever date."""
    lots = kept_lot_rows(feeds.lots, cfg, KEEP_MEASURES, exported=True).select("machine", F.col("exported_at").alias("at"))
    log = group_log(injection_rows_typed(feeds.injection, feeds.roster)).select("machine", F.col("entered_at").alias("at"))
    since = [rosters.only_machines(rows, machines).groupBy("machine").agg(F.min("at").alias("since"))
             for rows, machines in ((lots, rosters.general_reported(feeds.roster, cfg)), (log, rosters.injection_reported(feeds.roster, cfg)))]
    known = since[0].unionByName(since[1])
    return runs.select("machine", *BY).distinct().join(known, "machine").filter(F.col("since") < _run_time("run_day"))


def archived_reports(feeds: Feeds, first: date, last: date, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every run's report rows, with the sheet, block and day index that place them in their tab."""
    machines = rosters.reported(feeds.roster)
    run_days = F.filter(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day")), lambda d: F.weekday(d) < 5)

    def grid(report: str, sheet: Column, days: int) -> DataFrame:
        placed = rosters.with_sheet_block(machines, per_sheet=report == "daily")
        shown = F.array(*[business_day_before("run_day", n) for n in reversed(range(days))])
        return (placed.select("machine", "block", sheet.alias("sheet"), F.lit(report).alias("report"), F.explode(run_days).alias("run_day"))
                .select("*", F.posexplode(shown).alias("day_idx", "day")))

    measured = written(_measured(feeds, first, last, cfg), "archive-measures")  # both reports read it
    daily = grid("daily", F.col("report_sheet"), cfg.daily_days)
    weekly = grid("weekly", F.lit(cfg.weekly_sheet), cfg.weekly_days)
    return (fill_report_grid(daily, measured, _machines_with_history(feeds, daily, cfg), "daily", BY)
            .unionByName(fill_report_grid(weekly, measured, measured, "weekly", BY)))


def archive_reports(feeds: Feeds, out_dir: str, first: date, last: date, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store the rows and the formatted cells of every run from one business day to another; returns the stored rows.

    Each run has a folder of its own in both tables, so archiving it again replaces it.
    """
    reports = written(archived_reports(feeds, first, last, cfg).repartition("run_day"), "archive-rows")
    write_partitions(reports.select(*ARCHIVE_COLUMNS), f"{out_dir}/rows", BY)
    write_partitions(metric_cells(reports, cfg, BY), f"{out_dir}/cells", BY)
    schema = reports.select(*ARCHIVE_COLUMNS).schema
    stored = feeds.roster.sparkSession.read.schema(schema).parquet(f"{out_dir}/rows")
    return stored.filter(F.col("run_day").between(F.lit(first), F.lit(last))).select(*ARCHIVE_COLUMNS)
