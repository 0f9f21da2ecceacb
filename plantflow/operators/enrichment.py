"""The detail table: lot summaries joined to their stops and their valid standard.

Both sides are aggregated before the joins (one row per lot group, one per
stop event key, one per standard key), so the joins never multiply rows and
a hot machine or part only weighs on map-side partial aggregation.  The
standards side is tiny after its aggregation; adaptive execution turns that
join into a broadcast from the measured size, and into a sort-merge join if
a catalogue ever outgrows the threshold.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions.keys import injection_key, standard_key
from plantflow.functions.numbers import to_comma_number, to_hours_2dp, to_number
from plantflow.functions.text import no_ascii_spaces, trim_keep_null, trim_text
from plantflow.operators.lots import kept_lot_rows, lot_summary_from_kept, present_measures
from plantflow.sources.feeds import LOT_MEASURES
from plantflow.operators.standards import first_standard_rows
from plantflow.operators.stops import kept_stop_rows, stop_hours_by_key, stop_summary_from_kept

DETAIL_COLUMNS = (
    "event_key", "day", "machine", "part_code", "qty", "net_s", "process_s",
    "planned_stops", "unplanned_stops", "short_stops", "setup", "stop_h", "reason_h",
    "standard_key", "gph", "mul", "divisor", "part_name", "injection_key",
)


def lots_enriched(lots: DataFrame, stops: DataFrame, standards: DataFrame,
                  cfg: PlantConfig = DEFAULT_CONFIG, days: Optional[Sequence] = None,
                  measures: Sequence[str] = LOT_MEASURES, reasons: bool = True) -> DataFrame:
    """One row per lot group with stop hours, reason hours, standard and injection key.

    ``days`` restricts both feeds to those production dates before they are
    parsed; rows of a lot group and of its stops share the date, so the
    restricted table equals the full table's rows on those dates.
    ``measures`` limits the lot measures carried (the OEE figures need only
    quantity, net and process time).  ``reasons=False`` sums the stops of a key
    at once and leaves the reason hours empty.
    """
    lot_groups = lot_summary_from_kept(kept_lot_rows(lots, cfg, measures, days), cfg)
    kept_stops = kept_stop_rows(stops, cfg, days)
    stop_keys = stop_hours_by_key(kept_stops) if reasons else stop_summary_from_kept(kept_stops)
    return enrich_groups(lot_groups, stop_keys, standards)


def enrich_groups(lot_groups: DataFrame, stop_keys: DataFrame, standards: DataFrame, by: Sequence[str] = (),
                  carried: Sequence[str] = ()) -> DataFrame:
    """Join lot summary rows to per-key stop totals (event_key, stop_s[, reason_h]) and standards.

    With ``by``, both sides are also told apart by these columns, which come last in the result, before the
    columns of either side that are only ``carried`` along.
    """
    if "reason_h" not in stop_keys.columns:
        stop_keys = stop_keys.withColumn("reason_h", F.lit(None).cast("map<string,double>"))
    std = first_standard_rows(standards).drop("row_no")
    joined = (lot_groups
              .join(stop_keys, ["event_key", *by], "left")
              .withColumn("part_code", no_ascii_spaces(F.col("part_code")))
              .withColumn("standard_key", standard_key("machine", "part_code"))
              .join(std, "standard_key", "left"))
    unnamed = F.when(F.col("rows").isNull(), "nan").otherwise("")  # no standard at all, or one without a name
    name_token = F.coalesce(no_ascii_spaces(trim_keep_null("part_name")), unnamed)
    return joined.select(
        "event_key", "day", "machine", "part_code", *present_measures(lot_groups),
        to_hours_2dp(F.coalesce(F.col("stop_s"), F.lit(0.0))).alias("stop_h"),
        F.coalesce(F.col("reason_h"), F.create_map().cast("map<string,double>")).alias("reason_h"),
        "standard_key", "gph", "mul", "divisor", "part_name",
        injection_key("day", "machine", name_token).alias("injection_key"), *by, *carried,
    )


def with_rate_numbers(enriched: DataFrame) -> DataFrame:
    """Adds gph_n and mul_n: the standard texts read as comma numbers, 0 when missing."""
    return enriched.withColumns({
        "gph_n": to_comma_number("gph"),
        "mul_n": to_comma_number("mul"),
    })


def reason_columns(stops: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct kept reasons over the whole stop history, the wide table's columns."""
    return stops.filter(to_number("seconds") < cfg.max_stop_s).select(trim_text("message").alias("reason")).distinct()
