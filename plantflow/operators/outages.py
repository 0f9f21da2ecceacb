"""Outages: the time a machine really stood, with overlapping and repeated stops merged.

Stops are merged per machine and day first.  Only what reaches past midnight has to be followed from day to day,
and for that one row per machine and day is enough, so no task goes through a machine's whole stop history.
Times are whole microseconds on the plant's clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions import sql_fragments as sqlf
from plantflow.functions.keys import machine_key
from plantflow.functions.numbers import exact_sum
from plantflow.operators.stops import stop_rows_typed

SECOND, HOUR = 1_000_000, 3_600_000_000


def _clock(stamp: str) -> Column:
    """Microseconds since 1970 of a plant-time stamp of whole seconds, whatever the session's time zone."""
    return (F.unix_date(F.to_date(stamp)).cast("long") * 86400 + F.hour(stamp) * 3600 + F.minute(stamp) * 60 + F.second(stamp)) * SECOND


def _stamp(clock: str) -> Column:
    seconds = (F.col(clock).cast("decimal(20,0)") / F.lit(SECOND)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def _merged_by_day(stops: DataFrame, cfg: PlantConfig) -> DataFrame:
    """Stops that overlap or touch within one day of starts: machine_key, day, start, reason, end, stops, stop_s."""
    rows = (stop_rows_typed(stops, cfg, exported=False).filter("kept and day is not null and seconds > 0")
            .select(machine_key("machine").alias("machine_key"), "day", _clock("started_at").alias("at"), "seconds", "reason")
            .withColumn("end", F.col("at") + F.rint(F.col("seconds") * SECOND).cast("long")))
    once = rows.groupBy("machine_key", "day", "at", "end", "reason").agg(F.count(F.lit(1)).alias("stops"), exact_sum("seconds").alias("stop_s"))
    day = Window.partitionBy("machine_key", "day").orderBy("at", "end", "reason")
    before = F.max("end").over(day.rowsBetween(Window.unboundedPreceding, -1))
    return (once.withColumn("first", F.when(before.isNull() | (F.col("at") > before), F.col("at")))
            .withColumn("start", F.last("first", ignorenulls=True).over(day))
            .groupBy("machine_key", "day", "start", "reason")
            .agg(F.max("end").alias("end"), F.sum("stops").alias("stops"), exact_sum("stop_s").alias("stop_s")))


def outage_spans(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per outage: machine_key, start and end (microseconds), stops, stop_s and main_reason."""
    merged = _merged_by_day(stops, cfg)
    days = merged.groupBy("machine_key", "day").agg(F.max("start").alias("last"), F.max("end").alias("reach"))
    history = Window.partitionBy("machine_key").orderBy("day")  # one row a day
    earlier = F.max("reach").over(history.rowsBetween(Window.unboundedPreceding, -1))
    days = (days.withColumn("earlier", earlier)
            .withColumn("opened", F.last(F.when(F.col("earlier").isNull() | (F.col("last") > F.col("earlier")), F.col("last")), ignorenulls=True).over(history))
            .select("machine_key", "day", "earlier", F.lag("opened").over(history).alias("open")))
    joined = merged.join(days, ["machine_key", "day"]).withColumn("start", F.when(F.col("start") <= F.col("earlier"), F.col("open")).otherwise(F.col("start")))
    reasons = joined.groupBy("machine_key", "start", "reason").agg(F.max("end").alias("end"), F.sum("stops").alias("stops"), exact_sum("stop_s").alias("stop_s"))
    return reasons.groupBy("machine_key", "start").agg(
        F.max("end").alias("end"), F.sum("stops").alias("stops"), exact_sum("stop_s").alias("total_s"),
        F.min_by("reason", F.struct(-F.col("stop_s"), F.col("reason"))).alias("main_reason")).withColumnRenamed("total_s", "stop_s")


def machine_outages(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every outage with its length, the stops it is made of and the reason that took most of their time."""
    return outage_spans(stops, cfg).select(
        "machine_key", _stamp("start").alias("started_at"), _stamp("end").alias("ended_at"),
        ((F.col("end") - F.col("start")) / F.lit(float(SECOND))).alias("outage_s"), "stops", "stop_s", "main_reason")


def hourly_standstill(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Seconds of every clock hour that a machine stood, and the outages that cover or begin in it."""
    hour = F.explode(F.sequence(F.expr(f"start div {HOUR}"), F.expr(f"(end - 1) div {HOUR}"))).alias("hour")
    covered = outage_spans(stops, cfg).select("machine_key", "start", "end", hour).withColumn("hour", F.col("hour") * HOUR)
    inside = F.least("end", F.col("hour") + HOUR) - F.greatest("start", "hour")
    return (covered.groupBy("machine_key", "hour")
            .agg((F.sum(inside) / F.lit(float(SECOND))).alias("standstill_s"), F.count(F.lit(1)).alias("outages"),
                 F.count(F.when(F.col("start") >= F.col("hour"), 1)).alias("started"))
            .select("machine_key", _stamp("hour").alias("hour"), "standstill_s", "outages", "started"))


# Reference SQL (DuckDB), for tests.
_OUTAGES = f"""WITH {sqlf.stop_typed_cte()},
s AS (SELECT {sqlf.code_key('machine')} AS machine_key, started_at, started_at + to_microseconds(CAST(round(seconds * 1000000) AS BIGINT)) AS ended_at,
        seconds, reason FROM stop_typed WHERE kept AND day IS NOT NULL AND seconds > 0),
m AS (SELECT *, max(ended_at) OVER (PARTITION BY machine_key ORDER BY started_at, ended_at, reason
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM s),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR started_at > before THEN 1 ELSE 0 END)
        OVER (PARTITION BY machine_key ORDER BY started_at, ended_at, reason ROWS UNBOUNDED PRECEDING) AS outage FROM m),
r AS (SELECT machine_key, outage, reason, row_number() OVER (PARTITION BY machine_key, outage ORDER BY round(sum(seconds), 6) DESC, reason) AS place
      FROM n GROUP BY 1, 2, 3),
outages AS (SELECT n.machine_key, min(started_at) AS started_at, max(ended_at) AS ended_at, count(*) AS stops, sum(seconds) AS stop_s,
              min(r.reason) AS main_reason
            FROM n JOIN r ON r.machine_key = n.machine_key AND r.outage = n.outage AND r.place = 1 GROUP BY n.machine_key, n.outage)"""
MACHINE_OUTAGES_SQL = f"""{_OUTAGES}
SELECT machine_key, started_at, ended_at, epoch_us(ended_at - started_at) / 1000000.0 AS outage_s, stops, stop_s, main_reason FROM outages"""
HOURLY_STANDSTILL_SQL = f"""{_OUTAGES},
h AS (SELECT *, unnest(range(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS hour FROM outages)
SELECT machine_key, hour, sum(epoch_us(least(ended_at, hour + INTERVAL 1 HOUR) - greatest(started_at, hour))) / 1000000.0 AS standstill_s,
  count(*) AS outages, count(*) FILTER (WHERE started_at >= hour) AS started
FROM h GROUP BY 1, 2"""
