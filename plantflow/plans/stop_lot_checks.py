"""Analytics that combine stops with lot summaries, and lot-side sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions import sql_fragments as sqlf
from plantflow.functions.dates import month_start
from plantflow.functions.keys import machine_key
from plantflow.functions.text import code_key
from plantflow.operators.downtime import dated_stops
from plantflow.operators.lots import kept_lot_rows, lot_summary, lot_summary_from_kept
from plantflow.operators.stops import stop_summary


def mtbf_mttr(stops: DataFrame, lots: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean time between stops (net hours / stops) and mean stop minutes per machine-month."""
    s = (dated_stops(stops, cfg).filter(F.col("seconds") > 0)
         .withColumn("month", month_start("day"))
         .groupBy("machine_key", "month")
         .agg(F.count(F.lit(1)).alias("stops"), F.sum("seconds").alias("_s"), F.avg("seconds").alias("_avg")))
    net = (lot_summary(lots, cfg).withColumn("machine_key", machine_key("machine"))
           .withColumn("month", month_start("day"))
           .groupBy("machine_key", "month").agg(F.sum("net_s").alias("_net")))
    j = s.join(net, ["machine_key", "month"], "left")
    net_h = F.coalesce(F.col("_net"), F.lit(0.0)) / F.lit(3600.0)
    return j.select("machine_key", "month", "stops", (F.col("_s") / F.lit(3600.0)).alias("stop_h"),
                    (F.col("_avg") / F.lit(60.0)).alias("mttr_min"), net_h.alias("net_h"),
                    (net_h / F.col("stops")).alias("mtbf_h"))


def orphan_stops(stops: DataFrame, lots: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dated stop totals whose event key matches no lot summary."""
    s = stop_summary(stops, cfg).filter(~F.col("event_key").startswith("NaT"))
    lot_keys = lot_summary_from_kept(kept_lot_rows(lots, cfg), cfg).select("event_key")
    return (s.join(lot_keys, "event_key", "left_anti")
            .select("event_key", F.to_date(F.substring("event_key", 1, 10)).alias("day"), "stop_s"))


def approx_net_time_quantiles(lots: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG,
                              accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("net_s", [0.25, 0.5, 0.75], accuracy)
    return (kept_lot_rows(lots, cfg).withColumn("machine_key", machine_key("machine"))
            .groupBy("machine_key").agg(F.count(F.lit(1)).alias("lots"), q.alias("q"))
            .select("machine_key", "lots", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"),
                    F.col("q")[2].alias("q3")))


def approx_distinct_parts(lots: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG, lg_k: int = 12) -> DataFrame:
    """HLL sketch estimate of distinct parts per machine-month.

    The DataSketches HLL sketch counts small sets exactly (it stores the
    hashes themselves until it fills) and keeps a bounded relative error
    for large ones; sketches merge map-side, so no group ever collects its
    part list.  The sketch ignores empty strings, so every value is given a
    one-character prefix and a blank part code still counts once.
    """
    s = lot_summary(lots, cfg).select(
        machine_key("machine").alias("machine_key"), code_key("part_code").alias("part"),
        month_start("day").alias("month"))
    return (s.groupBy("machine_key", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), F.col("part")), lg_k))
                 .cast("double").alias("parts")))


# Reference SQL (DuckDB) of mtbf_mttr and orphan_stops, for tests.
MTBF_MTTR_SQL = f"""WITH {sqlf.lot_summary_cte()}, {sqlf.stop_kept_cte()},
s AS (SELECT {sqlf.code_key('machine')} AS machine_key, date_trunc('month', day) AS month, count(*) AS stops,
        sum(seconds) AS secs, avg(seconds) AS mean_s
      FROM stop_kept WHERE day IS NOT NULL AND seconds > 0 GROUP BY 1, 2),
n AS (SELECT replace(upper(machine), ' ', '') AS machine_key, date_trunc('month', day) AS month, sum(net_s) AS net
      FROM lot_summary GROUP BY 1, 2)
SELECT s.machine_key, s.month, stops, secs / 3600.0 AS stop_h, mean_s / 60.0 AS mttr_min,
  coalesce(net, 0.0) / 3600.0 AS net_h, coalesce(net, 0.0) / 3600.0 / stops AS mtbf_h
FROM s LEFT JOIN n ON n.machine_key = s.machine_key AND n.month = s.month"""

ORPHAN_STOPS_SQL = f"""WITH {sqlf.lot_summary_cte()}, {sqlf.stop_kept_cte()},
ss AS (SELECT {sqlf.event_key('day', 'machine', 'recipe')} AS event_key, sum(seconds) AS stop_s FROM stop_kept GROUP BY 1)
SELECT event_key, CAST(substr(event_key, 1, 10) AS DATE) AS day, stop_s FROM ss
WHERE NOT starts_with(event_key, 'NaT') AND event_key NOT IN (SELECT event_key FROM lot_summary)"""
