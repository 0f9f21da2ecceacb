"""Preview of a standards update: OEE now, and with the missing standards filled in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions import sql_fragments as sqlf
from plantflow.functions.dates import month_start
from plantflow.functions.numbers import exact_mean, exact_sum
from plantflow.functions.text import squeeze_key
from plantflow.operators.oee import availability, performance
from plantflow.operators.standards import with_standard_key
from plantflow.plans import rosters
from plantflow.plans.detail import proposed_standards
from plantflow.plans.history import enriched_rates
from plantflow.sources.feeds import Feeds


def standards_impact(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each roster machine's monthly performance and OEE, as they are and with the proposed standards.

    Only detail rows whose key the standards sheet lacks take proposed rates.  `filled` counts them and `missing`
    those that have no proposal either; a missing rate counts as 0 in the means.
    """
    listed = with_standard_key(feeds.standards).select("standard_key", F.lit(True).alias("listed")).distinct()
    proposed = proposed_standards(feeds.standards).select(
        "part_key", F.col("gph").alias("proposed_gph"), F.col("mul").alias("proposed_mul"))
    rows = (rosters.only_machines(enriched_rates(feeds, cfg), feeds.roster)
            .withColumns({"part_key": squeeze_key("part_code"), "month": month_start("day")})
            .join(listed, "standard_key", "left").join(proposed, "part_key", "left"))
    unlisted = F.col("listed").isNull()
    filled = unlisted & F.col("proposed_gph").isNotNull()

    def updated(rate: str) -> Column:
        return F.when(filled, F.col(f"proposed_{rate}")).otherwise(F.col(f"{rate}_n"))

    months = rows.groupBy("machine", "month").agg(
        F.count(F.when(filled, 1)).alias("filled"), F.count(F.when(unlisted & ~filled, 1)).alias("missing"),
        *[exact_sum(c).alias(c) for c in ("qty", "net_s", "process_s")],
        *[exact_mean(f"{rate}_n").alias(rate) for rate in ("gph", "mul")],
        *[exact_mean(updated(rate)).alias(f"new_{rate}") for rate in ("gph", "mul")])
    running = availability(F.col("net_s"), F.col("process_s"))
    now, new = (performance(F.col("qty"), F.col(f"{p}mul"), F.col(f"{p}gph"), F.col("net_s")) for p in ("", "new_"))
    return months.select("machine", "month", "filled", "missing", now.alias("performance"), new.alias("new_performance"),
                         (running * now).alias("oee"), (running * new).alias("new_oee"))


# Reference SQL (DuckDB), for tests.
STANDARDS_IMPACT_SQL = f"""WITH {sqlf.enriched_cte()},
sheet AS (SELECT row_no, {sqlf.comma_num('gph')} AS g, {sqlf.comma_num('mul')} AS m, {sqlf.squeeze('part_code')} AS part_key,
    {sqlf.squeeze('machine')} || {sqlf.squeeze('part_code')} AS own_key FROM part_standards),
firsts AS (SELECT *, row_no = min(row_no) OVER (PARTITION BY own_key) AS first FROM sheet),
p AS (SELECT part_key, arg_min(g, row_no) AS pg, arg_min(m, row_no) AS pm FROM firsts
      WHERE first AND g > 0 AND m > 0 AND part_key <> '' GROUP BY 1),
e AS (SELECT machine, CAST(date_trunc('month', day) AS DATE) AS month, qty, net_s, process_s, {sqlf.comma_num('gph')} AS g,
        {sqlf.comma_num('mul')} AS m, pg, pm, standard_key NOT IN (SELECT own_key FROM sheet) AS unlisted
      FROM enriched LEFT JOIN p ON part_key = {sqlf.squeeze('part_code')} WHERE machine IN (SELECT machine FROM machine_roster)),
s AS (SELECT machine, month, count(*) FILTER (WHERE unlisted AND pg IS NOT NULL) AS filled,
        count(*) FILTER (WHERE unlisted AND pg IS NULL) AS missing, sum(qty) AS qty, sum(net_s) / 3600.0 AS h,
        CASE WHEN sum(process_s) > 0 THEN sum(net_s) / sum(process_s) ELSE 0.0 END AS a, avg(g) AS g, avg(m) AS m,
        avg(CASE WHEN unlisted AND pg IS NOT NULL THEN pg ELSE g END) AS ng,
        avg(CASE WHEN unlisted AND pg IS NOT NULL THEN pm ELSE m END) AS nm
      FROM e GROUP BY 1, 2),
r AS (SELECT *, CASE WHEN g > 0 AND m > 0 AND h > 0 THEN qty / m / h / g ELSE 0.0 END AS performance,
        CASE WHEN ng > 0 AND nm > 0 AND h > 0 THEN qty / nm / h / ng ELSE 0.0 END AS new_performance FROM s)
SELECT machine, month, filled, missing, performance, new_performance, a * performance AS oee, a * new_performance AS new_oee
FROM r"""
