"""A small hand-built plant with results worked out from the formulas by hand.

All rows below are made up for the test.  Dates: Monday 15 and Tuesday 16
January 2024; the report runs on the 16th at 18:00 plant time.
"""

from datetime import date, datetime

import pytest

from plantflow.config import PlantConfig
from plantflow.operators.enrichment import lots_enriched
from plantflow.operators.injection import injection_unified
from plantflow.sources.feeds import FEED_SCHEMAS, Feeds

CFG = PlantConfig(as_of=datetime(2024, 1, 16, 18, 0))
TS = datetime(2024, 1, 16, 20, 0)

LOTS = [  # day, machine, part_code, qty, net_s, process_s
    ("15/01/2024", "B 1", "P 10", "600", "10800", "14400"),
    ("15/01/2024", " B 1 ", "P 10", "600", "10800", "21600"),
    ("15/01/2024", "B 1", "P 10", "0", "900", "900"),
    ("15/01/2024", "B 1", "P 10", "12,5", "900", "900"),
    ("2024-01-15", "B 1", "P 10", "50", "900", "900"),
    ("16/01/2024", "AC 1", "W1", "400", "7200", "9000"),
    ("16/01/2024", "AC 1", "ZZ", "100", "3600", "4500"),
    ("16/01/2024", "INY 2", "T5", "999", "14400", "18000"),
    ("13/01/2024", "H1", "X1", "10", "3600", "3600"),
]
STOPS = [  # start, machine, recipe, seconds, message
    ("15/01/2024 08:00:00", "b 1", "p10", "1800", "Atasco"),
    ("15/1/2024 9:30", "B 1", "P 10", "900", "Falta material"),
    ("15/01/2024 10:00:00", "B 1", "P 10", "23400", "Fin de turno"),
    ("16/01/2024 07:00:00", "INY 2", "T5", "450", "Atasco"),
    ("16/01/2024 07:00:00", "B 5", "P 10", "600", "Limpieza"),
]
STANDARDS = [  # row_no, machine, part_code, part_name, gph, mul, divisor
    (1, "B 1", "P10", "Buje", "125", "2", "1"),
    (2, "b1", "p 10", "Buje viejo", "999", "9", "1"),
    (3, "AC 1", "W1", "Eje", "250", "1", "1"),
    (4, "INY 2", "T5", "Tapa 5", "62,5", "4", "1"),
]
LOG = [  # row_no, day, machine, part_name, operator_id, rejects, logged_qty
    (1, "16/01/2024", "INYECTORA 2", "Tapa 5", "7", "10", "500"),
    (2, "16/01/2024", "INYECTORA 2", "Tapa5", "3", "5", "300"),
    (3, "16/01/2024", "INYECTORA 2", "Tapa 5", "7", "0", "x"),
    (4, "15/01/2024", "INYECTORA 3", "Base", "9", "0", "200"),
]
ROSTER = [
    ("INY 1", "injection", None, None, "INYECTORA 1"),
    ("INY 2", "injection", "INYECCION", 1, "INYECTORA 2"),
    ("INY 3", "injection", "INYECCION", 2, "INYECTORA 3"),
    ("B 1", "general", "B", 5, None),
    ("B 5", "general", "B", 9, None),
    ("AC 1", "general", "AC", 10, None),
    ("H1", "general", "H1", 17, None),
]


@pytest.fixture(scope="module")
def feeds(spark):
    lots = spark.createDataFrame([r + ("0", "0", "", "0", TS) for r in LOTS], FEED_SCHEMAS["lot_log"])
    stops = spark.createDataFrame([r + (TS,) for r in STOPS], FEED_SCHEMAS["stop_log"])
    std = spark.createDataFrame(STANDARDS, FEED_SCHEMAS["part_standards"])
    log = spark.createDataFrame(
        [(n, TS, d, m, p, o, rj, "", "", q, "", "Mañana", "") for n, d, m, p, o, rj, q in LOG],
        FEED_SCHEMAS["injection_log"])
    roster = spark.createDataFrame(ROSTER, FEED_SCHEMAS["machine_roster"])
    return Feeds(lots, stops, std, log, roster)


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_detail_table(feeds):
    e = lots_enriched(feeds.lots, feeds.stops, feeds.standards, CFG).collect()
    assert len(e) == 5
    rows = by_key(e, "machine", "part_code")
    b1 = rows[("B 1", "P10")]
    assert b1["qty"] == 1200 and b1["net_s"] == 21600 and b1["process_s"] == 32400
    assert b1["stop_h"] == 0.75
    assert b1["reason_h"] == {"Atasco": 0.5, "Falta material": 0.25}
    assert b1["gph"] == "125" and b1["part_name"] == "Buje"
    assert rows[("AC 1", "ZZ")]["injection_key"] == "2024-01-16_AC1_nan"
    assert rows[("INY 2", "T5")]["stop_h"] == 0.12


def test_injection_summary(feeds):
    e = lots_enriched(feeds.lots, feeds.stops, feeds.standards, CFG)
    u = injection_unified(feeds.injection, feeds.roster, e).collect()
    assert len(u) == 2
    k = by_key(u, "injection_key")[("2024-01-16_INY2_Tapa5",)]
    assert k["operator_ids"] == ["7", "3"] and k["rejects"] == 15 and k["logged_qty"] == 800
    assert k["event_key"] == "2024-01-16_INY2_T5"


def _approx(a, b):
    return a == pytest.approx(b, rel=1e-9, abs=1e-12)


def _tab_rows(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).select("sheet", "sheet_row", "sheet_col", "value").collect()))
