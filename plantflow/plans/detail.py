"""Analytics over the detail table and the standards sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions.dates import month_start
from plantflow.functions.numbers import to_comma_number
from plantflow.functions.text import squeeze_key
from plantflow.operators.enrichment import lots_enriched
from plantflow.operators.lots import KEEP_MEASURES, lot_summary
from plantflow.operators.standards import first_standard_rows, standards_first, with_standard_key
from plantflow.plans import rosters
from plantflow.sources.feeds import Feeds
from plantflow.functions import sql_fragments as sqlf


def _enriched(feeds: Feeds, cfg: PlantConfig, measures=KEEP_MEASURES) -> DataFrame:
    return lots_enriched(feeds.lots, feeds.stops, feeds.standards, cfg, None, measures)


def machine_history(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Activity span and totals per machine spelling of the detail table."""
    names = feeds.roster.select("machine", F.lit(True).alias("_on")).distinct()
    g = _enriched(feeds, cfg).groupBy("machine").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("active_days"),
        F.sum("qty").alias("qty"), (F.sum("net_s") / F.lit(3600.0)).alias("net_h"))
    return (g.join(F.broadcast(names), "machine", "left")
            .withColumn("on_roster", F.coalesce(F.col("_on"), F.lit(False))).drop("_on"))


def part_runs(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Production history per normalised standard key."""
    keys = first_standard_rows(feeds.standards).select("standard_key", F.lit(True).alias("_std"))
    g = _enriched(feeds, cfg).groupBy("standard_key").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days"), F.count(F.lit(1)).alias("groups"),
        F.sum("qty").alias("qty"), (F.sum("net_s") / F.lit(3600.0)).alias("net_h"),
        F.sum("stop_h").alias("stop_h"))
    return (g.join(keys, "standard_key", "left")
            .withColumn("has_standard", F.coalesce(F.col("_std"), F.lit(False))).drop("_std"))


def changeovers(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    g = _enriched(feeds, cfg, ("setup", "process_s")).groupBy("machine", "day").agg(
        F.count_distinct(F.upper("part_code")).alias("parts"),
        F.sum("setup").alias("_setup"), F.sum("process_s").alias("_proc"))
    return g.select("machine", "day", "parts", (F.col("_setup") / F.lit(3600.0)).alias("setup_h"),
                    F.when(F.col("_proc") > 0, F.col("_setup") / F.col("_proc"))
                    .otherwise(F.lit(0.0)).alias("setup_share"))


def setup_losses(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    s = rosters.only_machines(lot_summary(feeds.lots, cfg), feeds.roster)
    return s.withColumn("month", month_start("day")).groupBy("machine", "month").agg(
        F.count(F.lit(1)).alias("groups"),
        *[F.sum(c).alias(c) for c in ("planned_stops", "unplanned_stops", "short_stops", "setup")])


def lots_without_standard(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    e = _enriched(feeds, cfg).filter(
        F.col("gph").isNull() & F.col("mul").isNull() & F.col("divisor").isNull() & F.col("part_name").isNull())
    return e.groupBy("machine", "part_code").agg(
        F.first("standard_key").alias("standard_key"),
        F.count(F.lit(1)).alias("groups"), F.sum("qty").alias("qty"),
        (F.sum("net_s") / F.lit(3600.0)).alias("net_h"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def standards_unused(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    used = _enriched(feeds, cfg).select("standard_key")
    return (standards_first(feeds.standards).join(used, "standard_key", "left_anti")
            .select("standard_key", "row_no", "part_name"))


def effective_rate_vs_standard(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    std = (standards_first(feeds.standards).filter((F.col("gph") > 0) & (F.col("mul") > 0))
           .select("standard_key", "gph", "mul"))
    g = (_enriched(feeds, cfg).groupBy("standard_key")
         .agg(F.sum("net_s").alias("_net"), F.sum("qty").alias("qty")))
    j = g.join(std, "standard_key").filter(F.col("_net") > 0)
    net_h = F.col("_net") / F.lit(3600.0)
    actual = F.col("qty") / F.col("mul") / net_h
    return j.select("standard_key", net_h.alias("net_h"), "qty", actual.alias("actual_gph"), "gph",
                    (actual / F.col("gph")).alias("ratio"))


def proposed_standards(standards: DataFrame) -> DataFrame:
    """Each part's first usable standard in sheet order, on whatever machine: the draft for machines without one."""
    keyed = with_standard_key(standards)
    firsts = keyed.groupBy("standard_key").agg(F.min("row_no").alias("row_no"))
    usable = (keyed.join(firsts, ["standard_key", "row_no"])
              .select(squeeze_key("part_code").alias("part_key"), "row_no", "part_name",
                      to_comma_number("gph").alias("gph"), to_comma_number("mul").alias("mul"))
              .filter((F.col("part_key") != "") & (F.col("gph") > 0) & (F.col("mul") > 0)))
    return usable.groupBy("part_key").agg(F.min(F.struct("row_no", "part_name", "gph", "mul")).alias("s")).select("part_key", "s.*")


def standard_proposals(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Machines and parts produced without a standard, with the part's standard on another machine.

    ``speed`` compares the rate achieved with the proposed one; the proposal is null when no other
    machine has a usable standard for the part.
    """
    listed = with_standard_key(feeds.standards).select("standard_key").distinct()
    made = (_enriched(feeds, cfg).join(listed, "standard_key", "left_anti")
            .groupBy(squeeze_key("machine").alias("machine_key"), squeeze_key("part_code").alias("part_key"))
            .agg(F.sum("qty").alias("qty"), (F.sum("net_s") / F.lit(3600.0)).alias("net_h")))
    rate = F.col("qty") / F.col("net_h")
    return made.join(proposed_standards(feeds.standards), "part_key", "left").select(
        "machine_key", "part_key", "qty", "net_h", rate.alias("actual_rate"),
        F.col("row_no").alias("from_row_no"), "part_name", "gph", "mul",
        (rate / (F.col("gph") * F.col("mul"))).alias("speed"))


# Reference SQL (DuckDB) of machine_history, for tests.
MACHINE_HISTORY_SQL = f"""WITH {sqlf.lot_summary_cte()}
SELECT l.machine, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days,
  sum(qty) AS qty, sum(net_s) / 3600.0 AS net_h,
  coalesce(bool_or(r.machine IS NOT NULL), false) AS on_roster
FROM lot_summary l LEFT JOIN (SELECT DISTINCT machine FROM machine_roster) r ON r.machine = l.machine
GROUP BY l.machine"""

PART_RUNS_SQL = f"""WITH {sqlf.enriched_cte()}
SELECT e.standard_key, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days, count(*) AS groups,
  sum(qty) AS qty, sum(net_s) / 3600.0 AS net_h, sum(stop_h) AS stop_h,
  bool_or(s.standard_key IS NOT NULL) AS has_standard
FROM enriched e LEFT JOIN (SELECT DISTINCT standard_key FROM std_first) s ON s.standard_key = e.standard_key
GROUP BY e.standard_key"""

CHANGEOVERS_SQL = f"""WITH {sqlf.enriched_cte()}
SELECT machine, day, count(DISTINCT upper(part_code)) AS parts, sum(setup) / 3600.0 AS setup_h,
  CASE WHEN sum(process_s) > 0 THEN sum(setup) / sum(process_s) ELSE 0.0 END AS setup_share
FROM enriched GROUP BY 1, 2"""

SETUP_LOSSES_SQL = f"""WITH {sqlf.lot_summary_cte()}
SELECT machine, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS groups, sum(planned_stops) AS planned_stops,
  sum(unplanned_stops) AS unplanned_stops, sum(short_stops) AS short_stops, sum(setup) AS setup
FROM lot_summary WHERE machine IN (SELECT machine FROM machine_roster) GROUP BY 1, 2"""

LOTS_WITHOUT_STANDARD_SQL = f"""WITH {sqlf.enriched_cte()}
SELECT machine, part_code, min(standard_key) AS standard_key, count(*) AS groups, sum(qty) AS qty,
  sum(net_s) / 3600.0 AS net_h, min(day) AS first_day, max(day) AS last_day
FROM enriched WHERE gph IS NULL AND mul IS NULL AND divisor IS NULL AND part_name IS NULL GROUP BY 1, 2"""

STANDARDS_UNUSED_SQL = f"""WITH {sqlf.enriched_cte()},
f AS (SELECT * FROM (SELECT row_no, part_name, {sqlf.squeeze('machine')} || {sqlf.squeeze('part_code')} AS standard_key,
        row_number() OVER (PARTITION BY {sqlf.squeeze('machine')} || {sqlf.squeeze('part_code')} ORDER BY row_no) AS rn
      FROM part_standards) WHERE rn = 1)
SELECT standard_key, row_no, part_name FROM f WHERE standard_key NOT IN (SELECT standard_key FROM enriched)"""

EFFECTIVE_RATE_VS_STANDARD_SQL = f"""WITH {sqlf.enriched_cte()},
f AS (SELECT standard_key, {sqlf.comma_num('gph')} AS gph, {sqlf.comma_num('mul')} AS mul FROM std_first),
g AS (SELECT standard_key, sum(net_s) AS net, sum(qty) AS qty FROM enriched GROUP BY 1)
SELECT g.standard_key, net / 3600.0 AS net_h, qty, qty / mul / (net / 3600.0) AS actual_gph, gph,
  qty / mul / (net / 3600.0) / gph AS ratio
FROM g JOIN f ON f.standard_key = g.standard_key WHERE f.gph > 0 AND f.mul > 0 AND net > 0"""

STANDARD_PROPOSALS_SQL = f"""WITH {sqlf.enriched_cte()},
sheet AS (SELECT row_no, part_name, {sqlf.comma_num('gph')} AS gph, {sqlf.comma_num('mul')} AS mul,
    {sqlf.squeeze('part_code')} AS part_key, {sqlf.squeeze('machine')} || {sqlf.squeeze('part_code')} AS own_key
  FROM part_standards),
firsts AS (SELECT *, row_no = min(row_no) OVER (PARTITION BY own_key) AS first FROM sheet),
usable AS (SELECT *, row_number() OVER (PARTITION BY part_key ORDER BY row_no, part_name) AS place
  FROM firsts WHERE first AND gph > 0 AND mul > 0 AND part_key <> ''),
made AS (SELECT {sqlf.squeeze('machine')} AS machine_key, {sqlf.squeeze('part_code')} AS part_key, sum(qty) AS qty,
    sum(net_s) / 3600.0 AS net_h
  FROM enriched WHERE standard_key NOT IN (SELECT own_key FROM sheet) GROUP BY 1, 2)
SELECT machine_key, made.part_key, qty, net_h, qty / net_h AS actual_rate, row_no AS from_row_no, part_name, gph, mul,
  qty / net_h / (gph * mul) AS speed
FROM made LEFT JOIN usable ON usable.part_key = made.part_key AND place = 1"""
