"""Machine-days whose OEE figures left the machine's own usual range.

The range is that of a control chart for single values: the mean of the days before, plus and minus a multiple of the
mean step from one day to the next.  A day is judged only by earlier ones, so later exports of other days never
change an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions import sql_fragments as sqlf
from plantflow.plans.history import roster_machine_days
from plantflow.sources.feeds import Feeds

MEASURES = ("oee", "availability", "performance")
#: Machine-days that a day is judged against.
DAYS_BEFORE = 20
#: Limits in mean steps: three standard deviations, which a mean step holds 1.128 of.
STEPS = 2.66
#: A value counts as outside only beyond this share of the mean, so that rounding raises no alert.
SLACK = 1e-9


def oee_alerts(feeds: Feeds, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per reported machine, day and measure outside the limits; none before `DAYS_BEFORE` days of history."""
    days = roster_machine_days(feeds, cfg, reported_only=True)
    values = days.unpivot(["machine", "day"], list(MEASURES), "measure", "value")
    of_machine = Window.partitionBy("machine", "measure").orderBy("day")  # one row a day
    before = of_machine.rowsBetween(-DAYS_BEFORE, -1)
    steps_before = of_machine.rowsBetween(1 - DAYS_BEFORE, -1)  # the first of the days before has no step among them
    judged = (values.withColumn("step", F.abs(F.col("value") - F.lag("value").over(of_machine)))
              .select("machine", "day", "measure", "value", F.count("value").over(before).alias("known"),
                      F.avg("value").over(before).alias("mean"), F.avg("step").over(steps_before).alias("spread"))
              .filter(F.col("known") == DAYS_BEFORE)
              .withColumns({"lower": F.col("mean") - STEPS * F.col("spread"), "upper": F.col("mean") + STEPS * F.col("spread")}))
    slack = SLACK * F.col("mean")
    side = F.when(F.col("value") < F.col("lower") - slack, "low").when(F.col("value") > F.col("upper") + slack, "high")
    return (judged.withColumn("side", side).filter("side is not null")
            .select("machine", "day", "measure", "side", "value", "mean", "lower", "upper"))


# Reference SQL (DuckDB), for tests.
OEE_ALERTS_SQL = f"""WITH {sqlf.enriched_cte()},
{sqlf.machine_day_cte()},
v AS (UNPIVOT (SELECT machine, day, availability * performance AS oee, availability, performance FROM machine_day
               WHERE machine IN (SELECT machine FROM machine_roster WHERE report_sheet IS NOT NULL))
      ON oee, availability, performance INTO NAME measure VALUE value),
s AS (SELECT *, abs(value - lag(value) OVER (PARTITION BY machine, measure ORDER BY day)) AS step,
        row_number() OVER (PARTITION BY machine, measure ORDER BY day) AS place FROM v),
m AS (SELECT *, avg(value) OVER (PARTITION BY machine, measure ORDER BY day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS mean,
        avg(step) OVER (PARTITION BY machine, measure ORDER BY day ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING) AS spread FROM s)
SELECT machine, day, measure, CASE WHEN value < mean THEN 'low' ELSE 'high' END AS side, value, mean,
  mean - 2.66 * spread AS lower, mean + 2.66 * spread AS upper
FROM m WHERE place > 20 AND abs(value - mean) > 2.66 * spread + 1e-9 * mean"""
