"""Boundary cases of the cleaning, rounding, formatting and calendar rules."""

from datetime import date, datetime

from pyspark.sql import functions as F
from plantflow.functions.dates import dmy_or_ymd, mdy_only, stamp_day, stop_start, strict_dmy
from plantflow.functions.formatting import count_cell, hours_cell, percent_cell
from plantflow.functions.keys import standard_key
from plantflow.functions.numbers import to_comma_number, to_hours_2dp, to_number
from plantflow.functions.text import trim_text
from plantflow.operators.oee import guarded_stop_h


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_numbers(spark):
    cases = {"62": 62.0, " 7 ": 7.0, "1.234": 1.234, "12,5": 0.0, "x": 0.0, "": 0.0, None: 0.0,
             "1e3": 1000.0, "-5": -5.0, "1d": 0.0, "nan": 0.0, "0x1p3": 0.0}
    for v, want in cases.items():
        assert one(spark, v, to_number("v")) == want, v
    for v, want in {"62,5": 62.5, "1.234,5": 0.0, "": 0.0}.items():
        assert one(spark, v, to_comma_number("v")) == want, v


def test_trim_unicode(spark):
    assert one(spark, "  B 1　\x1c", trim_text("v")) == "B 1"
    assert one(spark, "X​", trim_text("v")) == "X​"


def test_hours_rounding(spark):
    for s, want in {450.0: 0.12, 1962.0: 0.55, 2070.0: 0.57, -5.0: 0.0, 0.0: 0.0}.items():
        assert one(spark, s, to_hours_2dp("v"), "v double") == want, s


def test_unit_guard_and_formats(spark):
    assert one(spark, 24.0, guarded_stop_h(F.col("v")), "v double") == 24.0
    assert abs(one(spark, 25.0, guarded_stop_h(F.col("v")), "v double") - 25 / 3600) < 1e-15
    assert one(spark, 24.0, hours_cell("v"), "v double") == "24.00"
    assert one(spark, 25 / 3600, hours_cell("v"), "v double") == "0.01"
    assert one(spark, 2.5, count_cell("v"), "v double") == "2"
    assert one(spark, 3.5, count_cell("v"), "v double") == "4"
    assert one(spark, None, count_cell("v"), "v double") == "-"
    assert one(spark, 0.533333, percent_cell("v"), "v double") == "53.33%"


def test_dates(spark):
    assert one(spark, "8/1/2024", strict_dmy("v")) == date(2024, 1, 8)
    assert one(spark, "08/01/2024 06:00", strict_dmy("v")) is None
    assert one(spark, "31/02/2024", strict_dmy("v")) is None
    assert one(spark, "2024-01-05", dmy_or_ymd("v")) == date(2024, 1, 5)
    assert one(spark, "05/01/2024", mdy_only("v")) == date(2024, 5, 1)
    assert one(spark, "16/01/2024", mdy_only("v")) is None
    day, started = stop_start("v")
    row = spark.createDataFrame([("15/1/2024 9:30",), ("24/1/24 7:05:09",), ("1/25/2024",),
                                 ("15/01/2024 25:00",), ("sin dato",)], "v string").select(day, started).collect()
    assert [r[0] for r in row] == [date(2024, 1, 15), date(2024, 1, 24), date(2024, 1, 25), None, None]
    assert row[0][1] == datetime(2024, 1, 15, 9, 30) and row[2][1] == datetime(2024, 1, 25, 0, 0)


def test_key_collision(spark):
    df = spark.createDataFrame([("AC 1", "1X"), ("AC 11", "X"), ("b 1", "p 10​")], "m string, p string")
    keys = [r[0] for r in df.select(standard_key("m", "p")).collect()]
    assert keys == ["AC11X", "AC11X", "B1P10"]


def test_the_day_of_a_stop_is_read_without_its_time(spark):
    days = ("3/3/2025", "31/02/2025", "2025-3-9", "12/31/2025", "1/2/25", "x", "")
    times = ("", " 6:02", " 23:59:59", " 24:00", " 9:60", " 09:05:60", " 7:5", " 19:30:", "  8:00")
    cells = spark.createDataFrame([(d + t,) for d in days for t in times], "cell string")
    both = cells.select("cell", stamp_day(trim_text("cell")).alias("day"), stop_start("cell")[0].alias("expected"))
    assert both.filter("not (day <=> expected)").isEmpty() and both.filter("day is not null").count() == 4 * 3


def test_cells_are_trimmed_like_python_strings(spark):
    edges = ("", " ", "\u00a0", "\x1c", "\u3000 ", "\u200b", "\x00", "\x7f", "~", "ñ", "!")
    texts = [a + middle + b for a in edges for b in edges for middle in ("", "a b", "ñ")]
    found = spark.createDataFrame([(t,) for t in texts], "cell string").select("cell", trim_text("cell").alias("trimmed")).collect()
    assert all(r.trimmed == r.cell.strip() for r in found)
