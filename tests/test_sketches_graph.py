"""Approximate statistics and the part-identity graph against brute-force answers."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from plantflow.functions.text import no_ascii_spaces, squeeze_key, trim_text
from plantflow.operators.downtime import approx_stop_quantiles, dated_stops
from plantflow.operators.graph import part_identity_components
from plantflow.plans.stop_lot_checks import approx_distinct_parts
from plantflow.operators.lots import lot_summary
from plantflow.functions.dates import month_start
from plantflow.functions.text import code_key
from plantflow.sources.feeds import load_feeds


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stop_quantiles_within_rank_error(spark, sf):
    f = load_feeds(spark, sf_dir(sf))
    got = {r["machine_key"]: r for r in approx_stop_quantiles(f.stops).collect()}
    values = defaultdict(list)
    for r in dated_stops(f.stops).filter(F.col("seconds") > 0).select("machine_key", "seconds").collect():
        values[r[0]].append(r[1])
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k]["stops"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (k, col)


def test_distinct_parts_exact_when_small(spark):
    f = load_feeds(spark, sf_dir("sf0.01"))
    got = {(r[0], r[1]): r[2] for r in approx_distinct_parts(f.lots).collect()}
    exact = (lot_summary(f.lots).select(code_key("machine").alias("m"), code_key("part_code").alias("p"),
                                        month_start("day").alias("mo"))
             .groupBy("m", "mo").agg(F.count_distinct("p").alias("n")).collect())
    assert len(exact) == len(got)
    for m, mo, n in exact:
        est = got[(m, mo)]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def _brute_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for code, name in rows:
        for node in ((("code", code),) if code else ()) + ((("name", name),) if name else ()):
            parent.setdefault(node, node)
        if code and name:
            a, b = find(("code", code)), find(("name", name))
            if a != b:
                parent[a] = b
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        codes = sorted(v for t, v in members if t == "code")
        for node in members:
            out[node] = (codes[0] if codes else None, len(members) if codes else 1)
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_part_components_match_union_find(spark, sf):
    f = load_feeds(spark, sf_dir(sf))
    rows = [(r[0], r[1]) for r in f.standards.select(
        squeeze_key("part_code"), no_ascii_spaces(F.upper(trim_text("part_name")))).collect()]
    want = _brute_components(rows)
    got = {(r["node_type"], r["node"]): (r["component"], r["size"])
           for r in part_identity_components(f.standards).collect()}
    assert got == want


def test_components_join_shared_names(spark):
    # Made-up sheet rows: two codes share a name, a third code stands alone.
    df = spark.createDataFrame(
        [(1, "B 1", "X1", "Tapa", "1", "1", "1"), (2, "B 1", "X2", "tapa", "1", "1", "1"),
         (3, "B 2", "Y9", "Eje", "1", "1", "1"), (4, "B 2", "", "Solo", "1", "1", "1")],
        "row_no long, machine string, part_code string, part_name string, gph string, mul string, divisor string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in part_identity_components(df).collect()}
    assert got[("code", "X2")] == ("X1", 3) and got[("name", "TAPA")] == ("X1", 3)
    assert got[("code", "Y9")] == ("Y9", 2) and got[("name", "SOLO")] == (None, 1)
