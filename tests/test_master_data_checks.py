"""Checks of the standards sheet and the operators' log, compared with their rules written out in plain Python."""

import re
from collections import defaultdict

import pytest
from conftest import sf_dir

from plantflow.plans import profiling
from plantflow.plans import queries as q

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def squeezed(text):
    return re.sub("[\\s ​　]", "", text or "").upper()


def number(text):
    text = (text or "").strip(" \t\r\n ​　").replace(",", ".")
    return float(text) if NUMBER.fullmatch(text) else 0.0


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request):
    return sf_dir(request.param)


def test_standards_conflicts(spark, folder):
    keys = defaultdict(list)
    for r in table(spark, folder, "part_standards").collect():
        keys[squeezed(r.machine) + squeezed(r.part_code)].append((r.row_no, number(r.gph), number(r.mul)))
    want = set()
    for key, rows in keys.items():
        _, gph, mul = (sorted(set(x)) for x in zip(*rows))
        if len(gph) > 1 or len(mul) > 1:
            want.add((key, len(rows), *min(rows), gph[0], gph[-1], mul[0], mul[-1]))
    assert {tuple(r) for r in q.standards_conflicts(spark, folder).collect()} == want and want


def test_standard_key_collisions(spark, folder):
    pairs = defaultdict(set)
    for name in ("part_standards", "lot_log"):
        for r in table(spark, folder, name).select("machine", "part_code").distinct().collect():
            machine, part = squeezed(r.machine), squeezed(r.part_code)
            if machine and part:
                pairs[machine + part].add(f"{machine}|{part}")
    want = {(key, *sorted(found)) for key, found in pairs.items() if len(found) > 1}
    assert {(r.standard_key, *r.pairs) for r in q.standard_key_collisions(spark, folder).collect()} == want


def test_duplicate_injection_entries(spark, folder):
    entries = defaultdict(list)
    for r in table(spark, folder, "injection_log").collect():
        entries[tuple(v for k, v in r.asDict().items() if k != "row_no")].append(r.row_no)
    want = {(min(x), len(x), *sorted(x)) for x in entries.values() if len(x) > 1}
    assert {(r.first_row_no, r.copies, *r.row_nos) for r in q.duplicate_injection_entries(spark, folder).collect()} == want and want


def test_copies_are_counted_in_tasks_of_few_rows(spark):
    rows = [(str(n), None if n % 2 else "x") for n in range(1000)]
    frame = spark.createDataFrame([*rows, rows[3], rows[4], rows[4]], "a string, b string")
    found = profiling.duplicate_rows(frame, task_rows=100)
    assert found.rdd.getNumPartitions() >= 10
    assert sorted(map(tuple, found.collect())) == [("3", None, 2), ("4", "x", 3)]
