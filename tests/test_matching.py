"""Keys of lots with and without a named standard, and part identities over long chains."""

import datetime as dt

from pyspark.sql import functions as F

from plantflow.operators.enrichment import enrich_groups
from plantflow.operators.graph import part_identity_components

STANDARD = "row_no long, machine string, part_code string, part_name string, gph string, mul string, divisor string"


def test_nameless_standard_differs_from_none(spark):
    day = dt.date(2025, 11, 12)
    lots = spark.createDataFrame([(f"k{p}", day, "PRENSA 1", p, 1.0, 1.0, 1.0) for p in ("A1", "B2", "C3")],
                                 "event_key string, day date, machine string, part_code string, qty double, net_s double, process_s double")
    stops = spark.createDataFrame([], "event_key string, stop_s double")
    standards = spark.createDataFrame([(1, "PRENSA 1", "A1", None, "60", "1", "1"), (2, "PRENSA 1", "B2", "Tapa 5", "60", "1", "1")], STANDARD)
    keys = {r.part_code: r.injection_key for r in enrich_groups(lots, stops, standards).select("part_code", F.col("injection_key")).collect()}
    assert keys == {"A1": "2025-11-12_PRENSA1_", "B2": "2025-11-12_PRENSA1_Tapa5", "C3": "2025-11-12_PRENSA1_nan"}


def test_long_chain_is_one_component(spark):
    rows = [(2 * i + k, "M 1", f"P{i + k:03d}", f"name {i}", "1", "1", "1") for i in range(300) for k in (0, 1)]
    found = part_identity_components(spark.createDataFrame(rows, STANDARD)).collect()
    assert {(r.component, r["size"]) for r in found} == {("P000", 601)}
