"""Products and machines under one name, whatever the feeds call them, and what they made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions import sql_fragments as sqlf
from plantflow.functions.dates import month_start
from plantflow.functions.keys import machine_key
from plantflow.functions.numbers import exact_sum
from plantflow.functions.text import no_ascii_spaces, squeeze_key, trim_text
from plantflow.operators.enrichment import lots_enriched, with_rate_numbers
from plantflow.operators.graph import part_identity_components
from plantflow.operators.injection import injection_rows_typed
from plantflow.operators.lots import OEE_MEASURES
from plantflow.plans import rosters
from plantflow.sources.feeds import Feeds


def _detail(feeds: Feeds, cfg: PlantConfig) -> DataFrame:
    return lots_enriched(feeds.lots, feeds.stops, feeds.standards, cfg, None, OEE_MEASURES, reasons=False)


def _dated_entries(feeds: Feeds) -> DataFrame:
    return injection_rows_typed(feeds.injection, feeds.roster).filter("day is not null")


def injection_machines(roster: DataFrame) -> DataFrame:
    """Each spelling of an injection machine, folded, with the machine's name: called, name."""
    spelled = roster.filter("kind = 'injection'").select("machine", F.explode(F.array("machine", "log_alias")).alias("spelling"))
    return (spelled.select(squeeze_key("spelling").alias("called"), "machine").filter("called != ''")
            .groupBy("called").agg(F.min("machine").alias("name")))


def injection_reconciliation(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """The operators' log against the sensors' lots, per day, injection machine and part name.

    Each side is summed before they are paired, so nothing counts twice.  A side without a counterpart keeps its
    row, and a blank part name has none.
    """
    names = F.broadcast(injection_machines(feeds.roster))  # two spellings a machine

    def side(rows: DataFrame, *sums: Column) -> DataFrame:
        named = rows.withColumn("called", squeeze_key("machine")).join(names, "called")
        return (named.groupBy("day", "name", squeeze_key("part_name").alias("part")).agg(*sums)
                .withColumn("pair", F.when(F.col("part") != "", F.col("part"))))  # null pairs with nothing

    log = side(_dated_entries(feeds), F.count(F.lit(1)).alias("entries"), exact_sum("logged_qty").alias("logged_qty"), exact_sum("rejects").alias("rejects"))
    lots = side(_detail(feeds, cfg), exact_sum("qty").alias("lot_qty"), (exact_sum("net_s") / F.lit(3600.0)).alias("net_h"))
    lots = lots.withColumnRenamed("part", "lot_part")
    status = F.when(F.col("lot_part").isNull(), "log_only").when(F.col("part").isNull(), "lot_only").otherwise("both")
    return log.join(lots, ["day", "name", "pair"], "full").select(
        "day", F.col("name").alias("machine"), F.coalesce("part", "lot_part").alias("part"), status.alias("status"),
        "entries", "logged_qty", "rejects", "lot_qty", "net_h", (F.col("logged_qty") / F.col("lot_qty")).alias("ratio"))


def _named(rows: DataFrame, products: DataFrame, kind: str) -> DataFrame:
    """Rows with the product of their ``node``; a text that the standards don't know is its own product."""
    known = products.filter(F.col("node_type") == kind).select("node", "component")
    return rows.join(known, "node", "left").withColumn("product", F.coalesce("component", "node"))


def product_monthly_output(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """What the plant made of each product and month: all machines, part codes and part names of it together."""
    products = part_identity_components(feeds.standards)
    lots = (_detail(feeds, cfg).groupBy(squeeze_key("part_code").alias("node"), month_start("day").alias("month"), machine_key("machine").alias("machine"))
            .agg(exact_sum("qty").alias("qty"), exact_sum("net_s").alias("net_s")))
    log = (_dated_entries(feeds).groupBy(no_ascii_spaces(F.upper(trim_text("part_name"))).alias("node"), month_start("day").alias("month"))
           .agg(exact_sum("logged_qty").alias("logged_qty"), exact_sum("rejects").alias("rejects")))
    both = _named(lots, products, "code").unionByName(_named(log, products, "name"), allowMissingColumns=True)

    def total(c: str) -> Column:
        return F.coalesce(exact_sum(c), F.lit(0.0))

    return both.groupBy("product", "month").agg(
        total("qty").alias("qty"), (total("net_s") / F.lit(3600.0)).alias("net_h"), F.count_distinct("machine").alias("machines"),
        total("logged_qty").alias("logged_qty"), total("rejects").alias("rejects"))


def oee_loss_waterfall(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Where the process hours of each machine and month go: stops, slow running, rejects, and what is left.

    Lots without a usable standard have no ideal time, so their hours are kept apart as `unrated_h`.
    """
    keys = ("machine", "month")
    rows = rosters.only_machines(with_rate_numbers(_detail(feeds, cfg)), rosters.reported(feeds.roster)).withColumn("month", month_start("day"))
    rated = (F.col("gph_n") > 0) & (F.col("mul_n") > 0)

    def hours(c: str, which: Column) -> Column:
        return exact_sum(F.when(which, F.col(c)).otherwise(F.lit(0.0))) / F.lit(3600.0)

    ideal = F.when(rated, F.col("qty") / F.when(rated, F.col("mul_n")) / F.when(rated, F.col("gph_n")))
    sums = rows.groupBy(*keys).agg(hours("process_s", rated).alias("process_h"), hours("net_s", rated).alias("net_h"),
                                   F.coalesce(F.sum(ideal), F.lit(0.0)).alias("ideal_h"), hours("net_s", ~rated).alias("unrated_h"))
    log = (_dated_entries(feeds).groupBy("machine", month_start("day").alias("month"))
           .agg(exact_sum("rejects").alias("rejects"), exact_sum("logged_qty").alias("logged_qty")))
    made = F.col("logged_qty") + F.col("rejects")
    share = F.when(made > 0, F.col("rejects") / made).otherwise(F.lit(0.0))
    losses = sums.join(log, list(keys), "left").withColumn("reject_loss_h", F.col("ideal_h") * share).withColumn("good_h", F.col("ideal_h") - F.col("reject_loss_h"))
    return losses.select(*keys, "process_h", (F.col("process_h") - F.col("net_h")).alias("stop_loss_h"), "net_h", (F.col("net_h") - F.col("ideal_h")).alias("speed_loss_h"),
                         "ideal_h", "reject_loss_h", "good_h", F.when(F.col("process_h") > 0, F.col("good_h") / F.col("process_h")).otherwise(F.lit(0.0)).alias("oee"), "unrated_h")


# Reference SQL (DuckDB), for tests.
INJECTION_RECONCILIATION_SQL = f"""WITH {sqlf.enriched_cte()},
{sqlf.log_typed_cte()},
names AS (SELECT called, min(machine) AS name FROM (
            SELECT machine, {sqlf.squeeze('machine')} AS called FROM machine_roster WHERE kind = 'injection'
            UNION ALL SELECT machine, {sqlf.squeeze('log_alias')} FROM machine_roster WHERE kind = 'injection') WHERE called <> '' GROUP BY 1),
a AS (SELECT day, name, {sqlf.squeeze('part_name')} AS part, count(*) AS entries, sum(logged_qty) AS logged_qty, sum(rejects) AS rejects
      FROM log_rows JOIN names ON called = {sqlf.squeeze('machine')} WHERE day IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT day, name, {sqlf.squeeze('part_name')} AS part, sum(qty) AS lot_qty, sum(net_s) / 3600.0 AS net_h
      FROM enriched JOIN names ON called = {sqlf.squeeze('machine')} GROUP BY 1, 2, 3)
SELECT coalesce(a.day, b.day) AS day, coalesce(a.name, b.name) AS machine, coalesce(a.part, b.part) AS part,
  CASE WHEN b.day IS NULL THEN 'log_only' WHEN a.day IS NULL THEN 'lot_only' ELSE 'both' END AS status,
  entries, logged_qty, rejects, lot_qty, net_h, logged_qty / lot_qty AS ratio
FROM a FULL JOIN b ON a.day = b.day AND a.name = b.name AND a.part = b.part AND a.part <> ''"""

OEE_LOSS_WATERFALL_SQL = f"""WITH {sqlf.enriched_cte()},
{sqlf.log_typed_cte()},
e AS (SELECT machine, CAST(date_trunc('month', day) AS DATE) AS month, qty, net_s, process_s, {sqlf.comma_num('gph')} AS g, {sqlf.comma_num('mul')} AS m
      FROM enriched WHERE machine IN (SELECT machine FROM machine_roster WHERE report_sheet IS NOT NULL)),
s AS (SELECT machine, month, coalesce(sum(process_s) FILTER (WHERE g > 0 AND m > 0), 0) / 3600.0 AS process_h,
        coalesce(sum(net_s) FILTER (WHERE g > 0 AND m > 0), 0) / 3600.0 AS net_h,
        coalesce(sum(qty / m / g) FILTER (WHERE g > 0 AND m > 0), 0) AS ideal_h,
        coalesce(sum(net_s) FILTER (WHERE NOT (g > 0 AND m > 0)), 0) / 3600.0 AS unrated_h
      FROM e GROUP BY 1, 2),
r AS (SELECT machine, CAST(date_trunc('month', day) AS DATE) AS month,
        CASE WHEN sum(logged_qty + rejects) > 0 THEN sum(rejects) / sum(logged_qty + rejects) ELSE 0 END AS r
      FROM log_rows WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT s.machine, s.month, process_h, process_h - net_h AS stop_loss_h, net_h, net_h - ideal_h AS speed_loss_h, ideal_h,
  ideal_h * coalesce(r, 0) AS reject_loss_h, ideal_h - ideal_h * coalesce(r, 0) AS good_h,
  CASE WHEN process_h > 0 THEN (ideal_h - ideal_h * coalesce(r, 0)) / process_h ELSE 0.0 END AS oee, unrated_h
FROM s LEFT JOIN r ON r.machine = s.machine AND r.month = s.month"""
