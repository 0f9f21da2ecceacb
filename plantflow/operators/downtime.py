"""Downtime analytics over the typed stop rows.

All of them start from dated, kept stops and aggregate per machine key
(trimmed, upper-cased, ASCII spaces removed) and reason or month; windows
only run over those small aggregates, never over raw stop rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions.dates import month_start
from plantflow.functions.keys import machine_key
from plantflow.operators.stops import stop_rows_typed
from plantflow.functions import sql_fragments as sqlf


def dated_stops(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kept stops with a readable date, with their machine key."""
    return (stop_rows_typed(stops, cfg, started=False)
            .filter(F.col("kept") & F.col("day").isNotNull())
            .withColumn("machine_key", machine_key("machine")))


def downtime_by_reason(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stop hours per machine key and reason, with share of the machine's total and rank."""
    g = (dated_stops(stops, cfg).groupBy("machine_key", "reason")
         .agg(F.count(F.lit(1)).alias("stops"), (F.sum("seconds") / F.lit(3600.0)).alias("stop_h")))
    total = F.sum("stop_h").over(Window.partitionBy("machine_key"))
    rank = F.row_number().over(Window.partitionBy("machine_key").orderBy(F.desc("stop_h"), F.asc("reason")))
    return g.select(
        "machine_key", "reason", "stops", "stop_h",
        F.when(total > 0, F.col("stop_h") / total).alias("share"),
        rank.cast("int").alias("rank"),
    )


def top_downtime_reasons(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG, k: int = 5) -> DataFrame:
    return (downtime_by_reason(stops, cfg).filter(F.col("rank") <= k)
            .select("machine_key", "rank", "reason", "stop_h"))


def stop_duration_histogram(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stops per machine key in fixed duration bands."""
    s = F.col("seconds")
    band = (F.when(s <= 0, "<=0").when(s <= 60, "0-1m").when(s <= 300, "1-5m")
            .when(s <= 900, "5-15m").when(s <= 3600, "15-60m").otherwise("1h+"))
    return (dated_stops(stops, cfg).withColumn("band", band)
            .groupBy("machine_key", "band")
            .agg(F.count(F.lit(1)).alias("stops"), (F.sum("seconds") / F.lit(3600.0)).alias("stop_h")))


def reason_monthly_trend(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    return (dated_stops(stops, cfg).withColumn("month", month_start("day"))
            .groupBy("reason", "month")
            .agg(F.count(F.lit(1)).alias("stops"),
                 (F.sum("seconds") / F.lit(3600.0)).alias("stop_h"),
                 F.count_distinct("machine_key").alias("machines")))


def reason_vocabulary(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every trimmed reason of all stop rows, with the reasons that differ only in case."""
    g = stop_rows_typed(stops, cfg, started=False).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    g = g.withColumn("folded", F.lower("reason"))
    return g.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("folded")))


def approx_stop_quantiles(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 stop length per machine key (Greenwald-Khanna sketches)."""
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (dated_stops(stops, cfg).filter(F.col("seconds") > 0)
            .groupBy("machine_key")
            .agg(F.count(F.lit(1)).alias("stops"), q.alias("q"))
            .select("machine_key", "stops", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


# Reference SQL (DuckDB) of downtime_by_reason and reason_vocabulary, for tests.
DOWNTIME_BY_REASON_SQL = f"""WITH {sqlf.stop_kept_cte()},
g AS (SELECT {sqlf.code_key('machine')} AS machine_key, reason, count(*) AS stops, sum(seconds) / 3600.0 AS stop_h
      FROM stop_kept WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT machine_key, reason, stops, stop_h,
  CASE WHEN sum(stop_h) OVER (PARTITION BY machine_key) > 0
       THEN stop_h / sum(stop_h) OVER (PARTITION BY machine_key) END AS share,
  CAST(row_number() OVER (PARTITION BY machine_key ORDER BY stop_h DESC, reason ASC) AS INT) AS rank
FROM g"""

REASON_VOCABULARY_SQL = f"""WITH r AS (SELECT {sqlf.trim('message')} AS reason, count(*) AS rows FROM stop_log GROUP BY 1)
SELECT reason, rows, lower(reason) AS folded, count(*) OVER (PARTITION BY lower(reason)) AS variants FROM r"""

_DATED = f"""{sqlf.stop_kept_cte()},
dated AS (SELECT *, {sqlf.code_key('machine')} AS machine_key FROM stop_kept WHERE day IS NOT NULL)"""

STOP_DURATION_HISTOGRAM_SQL = f"""WITH {_DATED}
SELECT machine_key, CASE WHEN seconds <= 0 THEN '<=0' WHEN seconds <= 60 THEN '0-1m' WHEN seconds <= 300 THEN '1-5m'
  WHEN seconds <= 900 THEN '5-15m' WHEN seconds <= 3600 THEN '15-60m' ELSE '1h+' END AS band,
  count(*) AS stops, sum(seconds) / 3600.0 AS stop_h
FROM dated GROUP BY 1, 2"""

REASON_MONTHLY_TREND_SQL = f"""WITH {_DATED}
SELECT reason, date_trunc('month', day) AS month, count(*) AS stops, sum(seconds) / 3600.0 AS stop_h,
  count(DISTINCT machine_key) AS machines
FROM dated GROUP BY 1, 2"""

TOP_DOWNTIME_REASONS_SQL = f"""SELECT machine_key, rank, reason, stop_h FROM ({DOWNTIME_BY_REASON_SQL}) WHERE rank <= 5"""
