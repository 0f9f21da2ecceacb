"""Roster slices used by the reports.  The roster is a fixed list of machines,
so its slices are broadcast wherever they meet fact data."""

from __future__ import annotations

from datetime import date
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig


def reported(roster: DataFrame) -> DataFrame:
    return roster.filter(F.col("report_sheet").isNotNull())


def general_reported(roster: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    return reported(roster).filter(F.col("report_sheet") != F.lit(cfg.injection_sheet))


def injection_reported(roster: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    return reported(roster).filter(F.col("report_sheet") == F.lit(cfg.injection_sheet))


def only_machines(df: DataFrame, machines: DataFrame) -> DataFrame:
    """Rows whose machine equals one of ``machines`` exactly (broadcast semi join)."""
    return df.join(F.broadcast(machines.select("machine").distinct()), "machine", "left_semi")


def machine_day_grid(machines: DataFrame, days: Sequence[date]) -> DataFrame:
    """Every machine × report day, with the day's index, without a join."""
    arr = F.array(*[F.lit(d) for d in days])
    return machines.select("*", F.posexplode(arr).alias("day_idx", "day"))


def with_sheet_block(machines: DataFrame, per_sheet: bool) -> DataFrame:
    """Adds block: the machine's 0-based place by roster position, per sheet or overall."""
    w = Window.partitionBy("report_sheet").orderBy("position") if per_sheet else Window.orderBy("position")
    return machines.withColumn("block", F.row_number().over(w) - 1)
