"""The plant's central fact table: lots, stops and operators' log side by side per day, machine and product.

Each feed is summed by its own spellings first.  Machines then take their roster name and products the name that the
standards sheet gives them, and the three are added up.  Rows that match nothing keep their own text, so every
dated row counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions.numbers import exact_sum
from plantflow.functions.text import no_ascii_spaces, squeeze_key, trim_text
from plantflow.operators.graph import part_identity_components
from plantflow.operators.injection import injection_rows_typed
from plantflow.operators.lots import OEE_MEASURES, kept_lot_rows, lot_summary_from_kept
from plantflow.operators.stops import kept_stop_rows
from plantflow.sources.feeds import Feeds
from plantflow.sources.sinks import write_table
from plantflow.sources.workspace import written

#: What is summed of each feed.
FEED_SUMS = {"lots": ("qty", "net_s", "process_s"), "stops": ("stops", "stop_s"), "log": ("entries", "logged_qty", "rejects")}
COUNTS = ("stops", "entries")


class TotalsDiffer(ValueError):
    """The fact table does not add up to its feeds, so it was not published."""


def machine_names(roster: DataFrame) -> DataFrame:
    """Each folded spelling on the roster with its machine and report sheet: called, name, area."""
    sheets = roster.groupBy("machine").agg(F.min("report_sheet").alias("area"), F.collect_set("log_alias").alias("aliases"))
    spelled = sheets.select("machine", "area", F.explode(F.concat(F.array("machine"), "aliases")).alias("spelling"))
    first = F.min(F.struct("machine", "area")).alias("first")
    return (spelled.groupBy(squeeze_key("spelling").alias("called")).agg(first).filter("called != ''")
            .select("called", F.col("first.machine").alias("name"), F.col("first.area").alias("area")))


def _dated_rows(feeds: Feeds, cfg: PlantConfig) -> dict[str, DataFrame]:
    """The rows of each feed that enter the table, one measure a column."""
    one = F.lit(1).cast("bigint")
    return {
        "lots": lot_summary_from_kept(kept_lot_rows(feeds.lots, cfg, OEE_MEASURES), cfg),
        "stops": kept_stop_rows(feeds.stops, cfg).filter("day is not null").withColumns({"stops": one, "stop_s": F.col("seconds")}),
        "log": injection_rows_typed(feeds.injection, feeds.roster).filter("day is not null").withColumn("entries", one),
    }


def _total(measure: str) -> Column:
    total = F.sum(measure) if measure in COUNTS else exact_sum(measure)
    return F.coalesce(total, F.lit(0).cast("bigint") if measure in COUNTS else F.lit(0.0)).alias(measure)


def _facts(rows: dict[str, DataFrame], feeds: Feeds) -> DataFrame:
    """One row per day, machine and product in any feed, times in seconds."""
    name = no_ascii_spaces(F.upper(trim_text("part_name")))
    nodes = {"lots": ("code", squeeze_key("part_code")), "stops": ("code", squeeze_key("recipe")), "log": ("name", name)}
    sides = [rows[feed].groupBy("day", squeeze_key("machine").alias("called"), F.lit(kind).alias("node_type"), node.alias("node"))
             .agg(*[_total(m) for m in FEED_SUMS[feed]]) for feed, (kind, node) in nodes.items()]
    lots, stops, log = sides
    every = lots.unionByName(stops, allowMissingColumns=True).unionByName(log, allowMissingColumns=True)
    products = part_identity_components(feeds.standards).select("node_type", "node", "component")
    named = (every.join(F.broadcast(machine_names(feeds.roster)), "called", "left")  # a few spellings a machine
             .join(products, ["node_type", "node"], "left"))
    return (named.groupBy("day", F.coalesce("name", "called").alias("machine"), F.coalesce("component", "node").alias("product"))
            .agg(F.min("area").alias("area"), *[_total(m) for sums in FEED_SUMS.values() for m in sums]))


def check_totals(facts: DataFrame, rows: dict[str, DataFrame]) -> None:
    """Raises `TotalsDiffer` unless every measure of the facts adds up to that of its feed."""
    found = facts.agg(*[_total(m) for sums in FEED_SUMS.values() for m in sums]).first()
    for feed, sums in FEED_SUMS.items():
        expected = rows[feed].agg(*[_total(m) for m in sums]).first()
        for m in sums:
            if not math.isclose(found[m], expected[m], rel_tol=1e-9, abs_tol=1e-6):
                raise TotalsDiffer(f"{m}: {found[m]} in the fact table, {expected[m]} in {feed}")


def publish_daily_facts(feeds: Feeds, path: str, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replace the fact table at ``path`` once its sums agree with the feeds; returns it as stored."""
    rows = _dated_rows(feeds, cfg)
    facts = written(_facts(rows, feeds), "daily-facts")
    check_totals(facts, rows)

    def hours(seconds: str) -> Column:
        return (F.col(seconds) / F.lit(3600.0)).alias(seconds.replace("_s", "_h"))

    table = facts.select("day", "machine", "product", "area", "qty", hours("net_s"), hours("process_s"), "stops", hours("stop_s"),
                         "entries", "logged_qty", "rejects")
    write_table(table, path)
    return facts.sparkSession.read.schema(table.schema).parquet(path)
