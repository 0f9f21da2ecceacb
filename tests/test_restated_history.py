"""Late exports, outages, products and recovered lots: their laws, and hand-made odd cases."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from plantflow.operators.lots import lot_rejects
from plantflow.operators.outages import machine_outages
from plantflow.plans import products, recovery
from plantflow.plans.restatements import business_day_after, oee_restatements
from plantflow.sources.feeds import FEED_SCHEMAS, load_feeds

EXPORTED = datetime(2025, 6, 2, 20)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_business_days_after(spark):
    days = [date(2026, 1, 5) + timedelta(days=i) for i in range(7)]  # from a Monday on
    found = spark.createDataFrame([(d,) for d in days], "day date").select("day", *[business_day_after("day", n) for n in (1, 2, 5, 7)])
    for day, *after in found.collect():
        later = [d for i in range(1, 15) if (d := day + timedelta(days=i)).weekday() < 5]
        assert after == [later[n - 1] for n in (1, 2, 5, 7)]


def stops(spark, rows):
    """Made-up stops of machine B 1: start, seconds, reason."""
    return spark.createDataFrame([(start, "b 1", "P", seconds, reason, EXPORTED) for start, seconds, reason in rows], FEED_SCHEMAS["stop_log"])


def test_outages_run_past_midnight_and_through_several_days(spark):
    found = machine_outages(stops(spark, [
        ("01/06/2025 22:00", "7200", "x"), ("02/06/2025 00:00", "60.5", "y"), ("02/06/2025 00:01:00", "100", "y"),  # each touches or overlaps the last
        *[(f"{2 + h // 24:02d}/06/2025 {h % 24}:00", "18000", "long") for h in range(0, 49, 4)], ("04/06/2025 05:00:00", "1", "z"),
        ("04/06/2025 05:00:02", "1", "apart"), ("04/06/2025 05:00:02", "1", "apart"), ("04/06/2025 09:00", "0", "none"), ("s/f", "9", "no day")]))
    first, second = rows_of(found)
    assert first[:3] == ("B1", datetime(2025, 6, 1, 22), datetime(2025, 6, 4, 5, 0, 1)) and first[6] == "long"
    assert second[1:] == (datetime(2025, 6, 4, 5, 0, 2), datetime(2025, 6, 4, 5, 0, 3), 1.0, 2, 2.0, "apart")


def test_products_and_reconciliation_lose_nothing(spark):
    feeds = load_feeds(spark, sf_dir("odd"))
    made = products.product_monthly_output(feeds).agg(F.sum("qty"), F.sum("logged_qty")).first()
    entries = products._dated_entries(feeds)
    assert made[0] == pytest.approx(products._detail(feeds, recovery.DEFAULT_CONFIG).agg(F.sum("qty")).first()[0])
    assert made[1] == pytest.approx(entries.agg(F.sum("logged_qty")).first()[0])
    names = [r.called for r in products.injection_machines(feeds.roster).collect()]
    taken = entries.filter(F.upper(F.regexp_replace("machine", r"(?U)[\s\x{200b}]", "")).isin(names)).count()
    paired = products.injection_reconciliation(feeds)
    assert paired.agg(F.sum("entries")).first()[0] == taken
    assert paired.filter("part = '' and status = 'both'").isEmpty()


def test_recovery_moves_each_row_once(spark, tmp_path):
    def lot(day, qty, net, part="P 1"):  # made-up export rows
        return (day, " B 1 ", part, qty, net, "50", None, None, None, None, EXPORTED)

    lots = spark.createDataFrame([
        lot("02/06/2025", "10", "5"), lot("2025-06-02", "12,5", "1.5"), lot("2025-06-02", "12,5", "1.5"), lot("3/6/25 08:00", "7", "9", "Q"),
        lot("02/06/2025", "x", "5"), lot("s/f", "10", "5"), lot(None, None, None)], FEED_SCHEMAS["lot_log"])
    folder = str(tmp_path)
    recovery.quarantine_lots(lots, folder, "june")
    first = rows_of(recovery.recover_lots(lots, folder, "june"))
    assert [(r[0], r[4], r[7], r[9]) for r in first] == [("2025-06-02_B1_P1", 12.5, "qty", False)] * 2 + [("2025-06-03_B1_Q", 7.0, "day", True)]
    again = rows_of(recovery.recover_lots(lots, folder, "june"))
    waiting = spark.read.parquet(f"{folder}/waiting")
    assert again == first == rows_of(spark.read.parquet(f"{folder}/recovered").drop("batch"))
    assert waiting.count() + len(first) == lot_rejects(lots).count() == 6
