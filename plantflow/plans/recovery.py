"""Recover lots that were dropped only because of how their date or numbers were typed.

Rejected lots arrive in the quarantine's ``rejected`` table.  Recovery reads an import's rows from there under
looser rules and splits them: those that are production after all go to ``recovered``, the others stay in quarantine,
in ``waiting``.  Both are made from the same stored rows and replace what an earlier run made of this import.
So a rerun, also after a stop between the two, recovers nothing twice and loses nothing, and
identical rows are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions.dates import stop_start
from plantflow.functions.keys import event_key
from plantflow.functions.numbers import to_comma_number
from plantflow.functions.text import trim_text
from plantflow.operators.lots import KEEP_MEASURES, kept_lot_rows, lot_rejects
from plantflow.sources.feeds import FEED_SCHEMAS
from plantflow.sources.quarantine import read_batch, write_batch

REJECTED_LOTS = T.StructType([*FEED_SCHEMAS["lot_log"].fields, T.StructField("reason", T.StringType())])


def quarantine_lots(lots: DataFrame, quarantine: str, batch: str, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store the lots of one import that the summary drops."""
    return write_batch(lot_rejects(lots, cfg).select(*REJECTED_LOTS.fieldNames()), f"{quarantine}/rejected", batch)


def read_loosely(rejected: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rejected rows with their looser readings under ``read``, which is null for rows that stay rejected."""
    day, _ = stop_start("day")
    read = rejected.withColumn("read", F.struct(
        day.alias("day"), *[to_comma_number(c).alias(c) for c in ("qty", "net_s", "process_s")], *[trim_text(c).alias(c) for c in ("machine", "part_code")]))
    produced = F.col("read.day").isNotNull() & (F.col("read.qty") > 0) & (F.col("read.net_s") > cfg.min_net_s)
    return read.withColumn("read", F.when(produced, F.col("read")))


def recover_lots(lots: DataFrame, quarantine: str, batch: str, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Move the recoverable lots of one import out of quarantine; returns them as stored.

    ``lots`` is the feed whose summary shows which lot groups were missing altogether (``new_key``).
    """
    rejected = read_loosely(read_batch(lots.sparkSession, f"{quarantine}/rejected", batch, REJECTED_LOTS), cfg)
    known = kept_lot_rows(lots, cfg, KEEP_MEASURES).select("event_key").distinct().withColumn("known", F.lit(True))
    found = (rejected.filter("read is not null")
             .select(event_key("read.day", "read.machine", "read.part_code").alias("event_key"), "read.day", "read.machine", "read.part_code",
                     "read.qty", "read.net_s", "read.process_s", "reason", "exported_at")
             .join(known, "event_key", "left"))
    recovered = write_batch(found.select("*", F.col("known").isNull().alias("new_key")).drop("known"), f"{quarantine}/recovered", batch)
    write_batch(rejected.filter("read is null").drop("read"), f"{quarantine}/waiting", batch)
    return recovered
