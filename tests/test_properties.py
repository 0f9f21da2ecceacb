"""Source round trips, partition independence and plan shape."""

import inspect
import os

import pytest

from conftest import sf_dir
from plantflow.plans import queries as q
from plantflow.sources.feeds import FEED_SCHEMAS, read_feed
from plantflow.sources.sinks import write_table

TEXT_FEEDS = ("lot_log", "stop_log", "injection_log", "part_standards")


@pytest.mark.parametrize("feed", TEXT_FEEDS)
def test_csv_export_round_trip(spark, tmp_path, feed):
    orig = read_feed(spark, sf_dir("odd"), feed)
    out = os.path.join(str(tmp_path), f"{feed}.csv")
    write_table(orig, out, fmt="csv")
    back = read_feed(spark, str(tmp_path), feed, fmt="csv")
    text_cols = [f.name for f in FEED_SCHEMAS[feed].fields if f.dataType.simpleString() == "string"]
    # CSV cannot tell an empty cell from a missing one; both read back as null and both count as blank.
    norm = [f"coalesce({c}, '') AS {c}" if c in text_cols else c for c in orig.columns]
    a, b = orig.selectExpr(*norm), back.selectExpr(*norm)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


BATCH_QUERIES = [n for n, f in inspect.getmembers(q, inspect.isfunction)
                 if f.__module__ == q.__name__ and n not in (
                                                             "part_identity_components", "product_monthly_output")]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plans(spark, name):
    plan = getattr(q, name)(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, (name, node)


def test_hot_key_holding_a_third_of_rows(spark):
    # Made-up export rows: one machine-part-day holds a third of the lots and of the stops.
    from datetime import datetime
    from plantflow.operators.enrichment import lots_enriched
    ts = datetime(2025, 3, 3, 20, 0)
    lots, stops = [], []
    for i in range(3000):
        hot = i % 3 == 0
        day = "03/03/2025" if hot else f"{1 + i % 28:02d}/04/2025"
        part = "BJ100" if hot else f"P{i % 50}"
        lots.append((day, "B 2", part, str(1 + i % 7), str(100 + i), "200", "0", "0", "", "0", ts))
        stops.append((f"{day} 08:00", "b 2", part.lower(), str(i % 90), "Atasco", ts))
    ldf = spark.createDataFrame(lots, FEED_SCHEMAS["lot_log"]).repartition(12)
    sdf = spark.createDataFrame(stops, FEED_SCHEMAS["stop_log"]).repartition(12)
    std = spark.createDataFrame([], FEED_SCHEMAS["part_standards"])
    rows = {r["event_key"]: r for r in lots_enriched(ldf, sdf, std).collect()}
    hot = rows["2025-03-03_B2_BJ100"]
    assert hot["qty"] == sum(1 + i % 7 for i in range(0, 3000, 3))
    assert hot["net_s"] == sum(100 + i for i in range(0, 3000, 3))
    assert hot["process_s"] == 32400.0
    want_s = sum(i % 90 for i in range(0, 3000, 3))
    assert hot["stop_h"] == round(want_s / 3600, 2)
    assert len(rows) == 1 + len({(1 + i % 28, i % 50) for i in range(3000) if i % 3})
