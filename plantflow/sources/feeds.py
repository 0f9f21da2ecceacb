"""The raw feeds, read with fixed text schemas.

Every measure of a spreadsheet export is text, exactly as typed.  The feeds
are read with these schemas and no type inference, so a cell's meaning is
decided only by the cleaning rules.  Parquet is the default format; CSV
exports are read with the same schema.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plantflow.sources.sinks import CSV_OPTIONS

S = T.StringType()
TS = T.TimestampNTZType()
L = T.LongType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


FEED_SCHEMAS = {
    "lot_log": _schema(
        ("day", S), ("machine", S), ("part_code", S), ("qty", S), ("net_s", S),
        ("process_s", S), ("planned_stops", S), ("unplanned_stops", S),
        ("short_stops", S), ("setup", S), ("exported_at", TS)),
    "stop_log": _schema(
        ("start", S), ("machine", S), ("recipe", S), ("seconds", S),
        ("message", S), ("exported_at", TS)),
    "part_standards": _schema(
        ("row_no", L), ("machine", S), ("part_code", S), ("part_name", S),
        ("gph", S), ("mul", S), ("divisor", S)),
    "injection_log": _schema(
        ("row_no", L), ("entered_at", TS), ("day", S), ("machine", S),
        ("part_name", S), ("operator_id", S), ("rejects", S), ("shots", S),
        ("cavities", S), ("logged_qty", S), ("logged_qty_real", S),
        ("shift", S), ("notes", S)),
    "machine_roster": _schema(
        ("machine", S), ("kind", S), ("report_sheet", S),
        ("position", T.IntegerType()), ("log_alias", S)),
}

LOT_MEASURES = ("qty", "net_s", "process_s", "planned_stops", "unplanned_stops", "short_stops", "setup")
LOG_COUNTERS = ("rejects", "shots", "cavities", "logged_qty", "logged_qty_real")


def feed_path(base: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base, f"{name}.{fmt}")


def read_feed(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
              partitions: int | None = None) -> DataFrame:
    """Read one feed from ``base`` with its fixed schema (no inference).

    ``partitions`` deals the rows out evenly before they are parsed, which
    helps with a feed stored as one large row group.
    """
    schema = FEED_SCHEMAS[name]
    path = feed_path(base, name, fmt)
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unsupported feed format: {fmt}")
    return df.repartition(partitions) if partitions else df


@dataclass(frozen=True)
class Feeds:
    """The five inputs of one plant, read lazily."""

    lots: DataFrame
    stops: DataFrame
    standards: DataFrame
    injection: DataFrame
    roster: DataFrame


def load_feeds(spark: SparkSession, base: str, fmt: str = "parquet", partitions: int | None = None) -> Feeds:
    """The feeds of one folder; ``partitions`` deals out the three logs, see `read_feed`."""
    return Feeds(
        lots=read_feed(spark, base, "lot_log", fmt, partitions),
        stops=read_feed(spark, base, "stop_log", fmt, partitions),
        standards=read_feed(spark, base, "part_standards", fmt),
        injection=read_feed(spark, base, "injection_log", fmt, partitions),
        roster=read_feed(spark, base, "machine_roster", fmt),
    )
