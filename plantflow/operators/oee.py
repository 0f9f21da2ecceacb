"""Machine-day roll-up and the OEE measures.

availability = net / process time, performance = ((qty / mul) / net_h) / gph,
quality = 1, OEE = their product.  Ratios are not clamped.  Stop hours are
summed as whole hundredths (each detail row holds hours rounded to two
decimals), so the total does not depend on partitioning.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions.numbers import exact_mean, exact_sum

MEASURE_COLUMNS = ("oee", "availability", "performance", "quality", "rejects",
                   "qty", "net_h", "stop_h", "remaining_h")
OEE_COLUMNS = ("machine", "day", *MEASURE_COLUMNS)


def sum_hundredths(c: str) -> Column:
    return F.sum(F.rint(F.coalesce(F.col(c), F.lit(0.0)) * F.lit(100.0)).cast("bigint")) / F.lit(100.0)


def rollup(rows: DataFrame, keys: Sequence[str], qty_col: str = "qty") -> DataFrame:
    """Sums of quantity, net, process and stop time, plain means of the rates, per key.

    ``rows`` carries qty_col, net_s, process_s, stop_h, gph_n and mul_n;
    null times count as 0.
    """
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    return rows.groupBy(*keys).agg(
        exact_sum(z(qty_col)).alias("qty"),
        exact_sum(z("net_s")).alias("net_s"),
        exact_sum(z("process_s")).alias("process_s"),
        sum_hundredths("stop_h").alias("raw_stop_h"),
        exact_mean("gph_n").alias("gph_mean"),
        exact_mean("mul_n").alias("mul_mean"),
        exact_sum("gph_n").alias("gph_sum"),
        exact_sum("mul_n").alias("mul_sum"),
        F.count(F.lit(1)).alias("rows"),
    )


def guarded_stop_h(raw: Column, cfg: PlantConfig = DEFAULT_CONFIG) -> Column:
    """A stop total above the threshold is taken for seconds and divided by 3600."""
    return F.when(raw > cfg.stop_unit_threshold_h, raw / F.lit(3600.0)).otherwise(raw)


def availability(net_s: Column, process_s: Column) -> Column:
    return F.when(process_s > 0, net_s / process_s).otherwise(F.lit(0.0))


def performance(qty: Column, mul: Column, gph: Column, net_s: Column) -> Column:
    net_h = net_s / F.lit(3600.0)
    ok = (gph > 0) & (mul > 0) & (net_h > 0)
    return F.when(ok, ((qty / mul) / net_h) / gph).otherwise(F.lit(0.0))


def oee_measures(rolled: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds net_h, stop_h (unit rule), remaining_h and the four ratios to a roll-up."""
    net_s, proc, qty = F.col("net_s"), F.col("process_s"), F.col("qty")
    stop_h = guarded_stop_h(F.col("raw_stop_h"), cfg)
    net_h = net_s / F.lit(3600.0)
    avail = availability(net_s, proc)
    perf = performance(qty, F.col("mul_mean"), F.col("gph_mean"), net_s)
    return rolled.withColumns({
        "net_h": net_h,
        "stop_h": stop_h,
        "remaining_h": F.lit(cfg.shift_h) - net_h - stop_h,
        "availability": avail,
        "performance": perf,
        "quality": F.lit(1.0),
        "oee": avail * perf * F.lit(1.0),
        "rejects": F.lit(0).cast("bigint"),
    })


def null_measures() -> dict:
    return {c: F.lit(None).cast("bigint" if c == "rejects" else "double") for c in MEASURE_COLUMNS}


def idle_day_measures() -> dict:
    """A day with no production of a machine that has history: zero ratios, full quality."""
    m = null_measures()
    m.update({
        "oee": F.lit(0.0), "availability": F.lit(0.0), "performance": F.lit(0.0),
        "quality": F.lit(1.0), "rejects": F.lit(0).cast("bigint"),
    })
    return m


def fill_report_grid(grid: DataFrame, measured: DataFrame, history: DataFrame, style: str, by: Sequence[str] = ()) -> DataFrame:
    """Every (machine, day) of the grid with measures or report placeholders.

    With ``by``, all three tables are also told apart by these columns.
    style 'daily': no history at all → all null; idle day → zero ratios.
    style 'weekly': no rows or net time not > 0 → all null.
    """
    m = measured.select("machine", "day", *by, *[F.col(c).alias("_" + c) for c in MEASURE_COLUMNS],
                        F.col("net_s").alias("_net_s"))
    g = grid.join(m, ["machine", "day", *by], "left")
    if style == "daily":
        g = g.join(history.select("machine", *by, F.lit(True).alias("_hist")), ["machine", *by], "left")
        has_rows = F.col("_net_s").isNotNull()
        idle = idle_day_measures()
        out = {}
        for c in MEASURE_COLUMNS:
            out[c] = (F.when(has_rows, F.col("_" + c))
                      .when(F.col("_hist").isNotNull(), idle[c])
                      .otherwise(null_measures()[c]))
        g = g.withColumns(out)
    elif style == "weekly":
        ok = F.col("_net_s") > 0
        g = g.withColumns({c: F.when(ok, F.col("_" + c)).otherwise(null_measures()[c])
                           for c in MEASURE_COLUMNS})
    else:
        raise ValueError(style)
    return g.select(*[c for c in grid.columns], *MEASURE_COLUMNS)
