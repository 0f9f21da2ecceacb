"""The fact table, the report archive and alerts: against plain recounts and the reports they repeat."""

import re
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from plantflow.config import PlantConfig
from plantflow.operators.graph import part_identity_components
from plantflow.operators.injection import injection_rows_typed
from plantflow.operators.lots import lot_summary
from plantflow.operators.stops import stop_rows_typed
from plantflow.plans import alerts, archive, facts
from plantflow.sources.feeds import load_feeds


def folded(text):
    return re.sub(r"[\s\u200b]", "", (text or "").upper())


def test_facts_equal_a_plain_recount(spark, tmp_path):
    feeds = load_feeds(spark, sf_dir("odd"))
    products = {(r.node_type, r.node): r.component for r in part_identity_components(feeds.standards).collect()}
    names = {}
    for r in sorted(feeds.roster.collect(), key=lambda r: r.machine):
        for spelling in (r.machine, r.log_alias):
            names.setdefault(folded(spelling), (r.machine, r.report_sheet))
    names.pop("", None)
    expected = defaultdict(lambda: [0.0] * 8)

    def add(r, kind, text, at, *values):
        name = names.get(folded(r.machine), (folded(r.machine), None))
        row = expected[r.day, name[0], products.get((kind, text)) or text, name[1]]
        for i, v in enumerate(values, at):
            row[i] += v

    for r in lot_summary(feeds.lots).collect():
        add(r, "code", folded(r.part_code), 0, r.qty, r.net_s / 3600, r.process_s / 3600)
    for r in stop_rows_typed(feeds.stops).filter("kept and day is not null").collect():
        add(r, "code", folded(r.recipe), 3, 1, r.seconds / 3600)
    for r in injection_rows_typed(feeds.injection, feeds.roster).filter("day is not null").collect():
        add(r, "name", (r.part_name or "").strip().upper().replace(" ", ""), 5, 1, r.logged_qty, r.rejects)
    found = facts.publish_daily_facts(feeds, str(tmp_path / "facts")).collect()
    assert len(found) == len(expected)
    for r in found:
        assert list(r[4:]) == pytest.approx(expected[tuple(r[:4])]), r


def test_facts_that_do_not_add_up_are_not_published(spark):
    rows = facts._dated_rows(load_feeds(spark, sf_dir("odd")), PlantConfig())
    table = facts._facts(rows, load_feeds(spark, sf_dir("odd")))
    facts.check_totals(table, rows)
    with pytest.raises(facts.TotalsDiffer):
        facts.check_totals(table.filter("stops = 0"), rows)


FIRST, LAST = date(2025, 3, 3), date(2026, 2, 27)


def test_a_lot_is_summed_once_for_all_its_runs(spark):
    """Made-up lot of a Monday: half of it is exported that day, the rest and its stop on Wednesday evening."""
    feeds = load_feeds(spark, sf_dir("odd"))
    monday, late = datetime(2025, 6, 2, 9), datetime(2025, 6, 4, 18)
    lots = [("2/6/2025", "B 1", "P1", "10", "60", "20000", "0", "0", "0", "0", at) for at in (monday, late)]
    stops = [("2/6/2025 8:00", "B 1", "P1", "3600", "Atasco", late)]
    own = replace(feeds, lots=spark.createDataFrame(lots, feeds.lots.schema), stops=spark.createDataFrame(stops, feeds.stops.schema))
    detail = archive._detail(own, FIRST, LAST, PlantConfig())
    assert detail.count() == 1
    runs = archive._per_run(detail, FIRST, LAST, PlantConfig()).orderBy("run_day").select("run_day", "qty", "process_s", "stop_h").collect()
    early, full = (10.0, 20000.0, 0.0), (20.0, 32400.0, 1.0)
    assert [tuple(r) for r in runs] == [(date(2025, 6, 2 + n), *(early if n < 3 else full)) for n in range(5)]


def test_later_days_change_no_earlier_alert(spark):
    feeds = load_feeds(spark, sf_dir("odd"))
    early = replace(feeds, lots=feeds.lots.filter(~F.col("day").rlike("2026")))
    before = F.col("day") < date(2026, 1, 1)
    found = sorted(map(tuple, alerts.oee_alerts(feeds).filter(before).collect()))
    assert found and found == sorted(map(tuple, alerts.oee_alerts(early).filter(before).collect()))
