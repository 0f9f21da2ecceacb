"""The detail table merged by export date, against the table made from all rows at once."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from plantflow.functions.dates import may_name_day, strict_dmy, stop_start
from plantflow.operators.enrichment import lots_enriched
from plantflow.sources.feeds import load_feeds
from conftest import sf_dir


def _until(feed, last):
    return feed.filter(F.col("exported_at").isNull() | (F.to_date("exported_at") <= F.lit(last)))


def test_day_search_passes_every_cell_of_the_day(spark):
    f = load_feeds(spark, sf_dir("sf0.01"))
    for days in ([date(2025, 5, 3), date(2025, 11, 12)], [date(2026, 2, 2)]):
        for feed, cell, day in ((f.lots, "day", strict_dmy("day")), (f.stops, "start", stop_start("start")[0])):
            of_days = feed.filter(day.isin(days))
            assert of_days.count() > 0
            assert of_days.filter(~may_name_day(cell, days)).count() == 0
