"""Every past state of the lot events' totals, kept up to date as lots and stops are exported.

A version holds from the export date that brought it until the next one.  A run stores the sums of the newly exported
rows and makes the versions of the production days that they touch anew, so applying an export date again adds none.
The versions that hold now lie in a folder of their own, which is read without the past ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions.keys import event_key
from plantflow.functions.numbers import exact_sum
from plantflow.plans.detail_merge import applied_through, quarter_ends, record_applied, store_sums
from plantflow.sources.sinks import write_partitions

TOTALS = ("qty", "net_s", "process_s", "stop_s")
VERSION_COLUMNS = ("event_key", "version", "valid_from", "valid_to", *TOTALS)
STORED = ("event_key string, version int, valid_from date, valid_to date, " + ", ".join(f"{c} double" for c in TOTALS)
          + ", current boolean, day date")


def event_versions(lot_sums: DataFrame, stop_sums: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """The versions of each lot event, from its sums per export date.

    The process time is capped for each spelling of machine and part, so what an export adds to it is the step of the
    capped total.  An event has one row per export date here, however many lots it has.
    """
    spelling = Window.partitionBy("day", "machine", "part_code").orderBy("export_day")
    so_far = F.sum("process_s").over(spelling.rowsBetween(Window.unboundedPreceding, 0))
    lots = (lot_sums.withColumn("capped", F.least(so_far, F.lit(cfg.process_cap_s)))
            .withColumn("process_s", F.col("capped") - F.lag("capped", 1, 0.0).over(spelling))
            .select(event_key("day", "machine", "part_code").alias("event_key"), "day", "export_day", "qty", "net_s", "process_s",
                    F.lit(True).alias("lot")))
    stops = stop_sums.select("event_key", "day", "export_day", F.col("seconds").alias("stop_s"), F.lit(False).alias("lot"))
    added = (lots.unionByName(stops, allowMissingColumns=True).groupBy("event_key", "day", "export_day")
             .agg(*[F.coalesce(exact_sum(c), F.lit(0.0)).alias(c) for c in TOTALS], F.bool_or("lot").alias("lot")))
    event = Window.partitionBy("event_key").orderBy("export_day")
    until_then = event.rowsBetween(Window.unboundedPreceding, 0)
    totals = (added.select("event_key", "day", "export_day", *[F.sum(c).over(until_then).alias(c) for c in TOTALS],
                           F.bool_or("lot").over(until_then).alias("known")).filter("known"))
    return (totals.withColumns({"version": F.row_number().over(event), "valid_to": F.lead("export_day").over(event)})
            .select("event_key", "version", F.col("export_day").alias("valid_from"), "valid_to", *TOTALS,
                    F.col("valid_to").isNull().alias("current"), "day"))


def add_versions(lots: DataFrame, stops: DataFrame, table_dir: str, through: date, cfg: PlantConfig = DEFAULT_CONFIG) -> None:
    """Apply the lots and stops exported after the last date applied and up to ``through``."""
    after = applied_through(lots.sparkSession, table_dir)
    if after is not None and through <= after:
        return
    versions = event_versions(*store_sums(lots, stops, table_dir, after, through, cfg), cfg)
    write_partitions(versions.repartition("day"), f"{table_dir}/versions", ["current", "day"])
    record_applied(lots.sparkSession, table_dir, through)


def stored_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """All versions; a filter on `current` reads only those that hold now."""
    return spark.read.schema(STORED).parquet(f"{table_dir}/versions")


def version_backlog(lots: DataFrame, stops: DataFrame, table_dir: str, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the versions from a history of exports, one calendar quarter of export dates at a time."""
    for through in quarter_ends(lots, stops):
        add_versions(lots, stops, table_dir, through, cfg)
    return stored_versions(lots.sparkSession, table_dir).select(*VERSION_COLUMNS)
