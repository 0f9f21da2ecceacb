"""Data-quality views of the raw feeds: profiles, bad cells, lateness, spellings, copies.

Per-column statistics unpivot each table to (column, value) cells and
aggregate those, so every column is profiled in one pass and one shuffle
of distinct cells instead of one count-distinct expansion per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.functions.dates import dmy_or_ymd, stop_start, strict_dmy
from plantflow.functions.numbers import PLAIN_DECIMAL
from plantflow.functions.text import squeeze_key, squeeze_spaces, trim_text
from plantflow.operators.injection import alias_machines
from plantflow.sources.feeds import LOG_COUNTERS, LOT_MEASURES, Feeds
from plantflow.functions import sql_fragments as sqlf

FEED_NAMES = ("lot_log", "stop_log", "part_standards", "injection_log", "machine_roster")


def _tables(feeds: Feeds):
    return dict(zip(FEED_NAMES, (feeds.lots, feeds.stops, feeds.standards, feeds.injection, feeds.roster)))


def _profile_one(name: str, df: DataFrame) -> DataFrame:
    cells = []
    for f in df.schema.fields:
        text = isinstance(f.dataType, T.StringType)
        blank = (trim_text(f.name) == "") & F.col(f.name).isNotNull() if text else F.lit(False)
        cells.append(F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"),
                              blank.alias("blank")))
    long = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    per_value = long.groupBy("column_name", "value", "blank").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    ).select(F.lit(name).alias("table_name"), "column_name", "rows", "nulls", "blanks", "distinct_values")


def table_profile(feeds: Feeds) -> DataFrame:
    out = None
    for name, df in _tables(feeds).items():
        p = _profile_one(name, df)
        out = p if out is None else out.unionByName(p)
    return out


def _bad_cells(name: str, df: DataFrame, rules) -> DataFrame:
    cells = [F.struct(F.lit(col).alias("column_name"), trim_text(col).alias("t"),
                      (F.col(col).isNotNull() & (trim_text(col) != "") & ~ok).alias("bad"))
             for col, ok in rules]
    long = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*").filter("bad")
    return (long.groupBy("column_name").agg(F.count(F.lit(1)).alias("bad"), F.min("t").alias("example"))
            .select(F.lit(name).alias("table_name"), "column_name", "bad", "example"))


def unparseable_cells(feeds: Feeds) -> DataFrame:
    """Non-blank cells that the cleaning rules turn into 0 or null, per column."""
    def num_ok(c):
        return trim_text(c).rlike(PLAIN_DECIMAL)

    def comma_ok(c):
        return F.translate(trim_text(c), ",", ".").rlike(PLAIN_DECIMAL)

    stop_day, _ = stop_start("start")
    parts = [
        _bad_cells("lot_log", feeds.lots,
                   [(m, num_ok(m)) for m in LOT_MEASURES] + [("day", strict_dmy("day").isNotNull())]),
        _bad_cells("stop_log", feeds.stops, [("seconds", num_ok("seconds")), ("start", stop_day.isNotNull())]),
        _bad_cells("part_standards", feeds.standards, [(c, comma_ok(c)) for c in ("gph", "mul", "divisor")]),
        _bad_cells("injection_log", feeds.injection,
                   [(c, num_ok(c)) for c in LOG_COUNTERS] + [("day", dmy_or_ymd("day").isNotNull())]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lag_band(lag):
    return (F.when(lag < 0, "before").when(lag == 0, "0").when(lag == 1, "1")
            .when(lag <= 7, "2-7").otherwise("8+"))


def late_arrivals(feeds: Feeds) -> DataFrame:
    """Rows per band of days between the production date and the export or entry time."""
    stop_day, _ = stop_start("start")
    sides = [
        ("lot_log", feeds.lots.select(strict_dmy("day").alias("d"), F.to_date("exported_at").alias("t"))),
        ("stop_log", feeds.stops.select(stop_day.alias("d"), F.to_date("exported_at").alias("t"))),
        ("injection_log", feeds.injection.select(dmy_or_ymd("day").alias("d"), F.to_date("entered_at").alias("t"))),
    ]
    out = None
    for name, df in sides:
        g = (df.filter(F.col("d").isNotNull())
             .select(_lag_band(F.datediff("t", "d")).alias("band"))
             .groupBy("band").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "band", "rows"))
        out = g if out is None else out.unionByName(g)
    return out


def machine_spellings(feeds: Feeds) -> DataFrame:
    """Every trimmed machine spelling per feed, its normalised form and its roster match."""
    inj = alias_machines(feeds.injection, feeds.roster)
    sources = [("lot_log", feeds.lots), ("stop_log", feeds.stops),
               ("part_standards", feeds.standards), ("injection_log", inj)]
    out = None
    for name, df in sources:
        g = (df.select(trim_text("machine").alias("spelling")).groupBy("spelling")
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("source"), "spelling", "rows"))
        out = g if out is None else out.unionByName(g)
    out = out.withColumn("normalised", squeeze_spaces("spelling"))
    roster = feeds.roster.select(F.col("machine").alias("roster_machine"),
                                 squeeze_spaces("machine").alias("normalised")).dropDuplicates(["normalised"])
    return (out.join(F.broadcast(roster), "normalised", "left")
            .select("source", "spelling", "rows", "normalised", "roster_machine",
                    F.coalesce(F.col("spelling") == F.col("roster_machine"), F.lit(False)).alias("exact")))


def duplicate_rows(df: DataFrame, task_rows: int = 250_000) -> DataFrame:
    """Groups of rows equal in every column (nulls equal), with their number of copies.

    Nearly all rows differ, and a task holds those it compares.  They are therefore dealt out by their content before
    any are counted, to as many tasks as the table needs for about ``task_rows`` rows each.
    """
    tasks = df.count() // task_rows + 1
    return (df.repartition(tasks, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def standard_key_collisions(feeds: Feeds) -> DataFrame:
    """Standard keys reached by two or more distinct (machine, part) pairs."""
    def pairs(df):
        return df.select(squeeze_key("machine").alias("m"), squeeze_key("part_code").alias("p"))

    p = (pairs(feeds.standards).unionByName(pairs(feeds.lots))
         .filter((F.col("m") != "") & (F.col("p") != "")).distinct())
    g = p.groupBy(F.concat("m", "p").alias("standard_key")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.concat_ws("|", "m", "p"))).alias("pairs"))
    return g.filter(F.col("_n") >= 2).select("standard_key", "pairs")


# Reference SQL (DuckDB) of late_arrivals and duplicate_lot_rows, for tests.
def _lag_sql(d: str, t: str, name: str, table: str) -> str:
    lag = f"datediff('day', {d}, CAST({t} AS DATE))"
    band = (f"CASE WHEN {lag} < 0 THEN 'before' WHEN {lag} = 0 THEN '0' WHEN {lag} = 1 THEN '1' "
            f"WHEN {lag} <= 7 THEN '2-7' ELSE '8+' END")
    return f"SELECT '{name}' AS table_name, {band} AS band FROM {table} WHERE {d} IS NOT NULL"


LATE_ARRIVALS_SQL = f"""SELECT table_name, band, count(*) AS rows FROM (
  {_lag_sql(sqlf.strict_dmy('day'), 'exported_at', 'lot_log', 'lot_log')}
  UNION ALL {_lag_sql(sqlf.stop_day('start'), 'exported_at', 'stop_log', 'stop_log')}
  UNION ALL {_lag_sql(sqlf.dmy_or_ymd('day'), 'entered_at', 'injection_log', 'injection_log')}
) GROUP BY 1, 2"""

DUPLICATE_LOT_ROWS_SQL = """SELECT day, machine, part_code, qty, net_s, process_s, planned_stops, unplanned_stops,
  short_stops, setup, exported_at, count(*) AS copies
FROM lot_log GROUP BY ALL HAVING count(*) >= 2"""

DUPLICATE_STOP_ROWS_SQL = """SELECT start, machine, recipe, seconds, message, exported_at, count(*) AS copies
FROM stop_log GROUP BY ALL HAVING count(*) >= 2"""

_TEXT_COLUMNS = {
    "lot_log": ("day", "machine", "part_code", "qty", "net_s", "process_s", "planned_stops", "unplanned_stops",
                "short_stops", "setup"),
    "stop_log": ("start", "machine", "recipe", "seconds", "message"),
    "part_standards": ("machine", "part_code", "part_name", "gph", "mul", "divisor"),
    "injection_log": ("day", "machine", "part_name", "operator_id", "rejects", "shots", "cavities", "logged_qty",
                      "logged_qty_real", "shift", "notes"),
    "machine_roster": ("machine", "kind", "report_sheet", "log_alias"),
}
_OTHER_COLUMNS = {"lot_log": ("exported_at",), "stop_log": ("exported_at",), "part_standards": ("row_no",),
                  "injection_log": ("row_no", "entered_at"), "machine_roster": ("position",)}


def _profile_sql(table: str, col: str, text: bool) -> str:
    blanks = f"count(*) FILTER (WHERE {col} IS NOT NULL AND {sqlf.trim(col)} = '')" if text else "0"
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
            f"count(*) - count({col}) AS nulls, {blanks} AS blanks, count(DISTINCT {col}) AS distinct_values "
            f"FROM {table}")


TABLE_PROFILE_SQL = "\nUNION ALL ".join(
    [_profile_sql(t, c, True) for t, cs in _TEXT_COLUMNS.items() for c in cs]
    + [_profile_sql(t, c, False) for t, cs in _OTHER_COLUMNS.items() for c in cs])


def _bad_sql(table: str, col: str, ok: str) -> str:
    t = sqlf.trim(col)
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS bad, min({t}) AS example "
            f"FROM {table} WHERE {col} IS NOT NULL AND {t} <> '' AND NOT coalesce({ok}, false) HAVING count(*) > 0")


def _num_ok(col: str) -> str:
    return f"regexp_full_match({sqlf.trim(col)}, '{sqlf.DECIMAL_RE}')"


UNPARSEABLE_CELLS_SQL = "\nUNION ALL ".join(
    [_bad_sql("lot_log", m, _num_ok(m)) for m in sqlf.LOT_MEASURES]
    + [_bad_sql("lot_log", "day", f"{sqlf.strict_dmy('day')} IS NOT NULL"),
       _bad_sql("stop_log", "seconds", _num_ok("seconds")),
       _bad_sql("stop_log", "start", f"{sqlf.stop_day('start')} IS NOT NULL")]
    + [_bad_sql("part_standards", c, f"regexp_full_match(replace({sqlf.trim(c)}, ',', '.'), '{sqlf.DECIMAL_RE}')")
       for c in ("gph", "mul", "divisor")]
    + [_bad_sql("injection_log", c, _num_ok(c)) for c in ("rejects", "shots", "cavities", "logged_qty", "logged_qty_real")]
    + [_bad_sql("injection_log", "day", f"{sqlf.dmy_or_ymd('day')} IS NOT NULL")])

MACHINE_SPELLINGS_SQL = f"""WITH s AS (
  SELECT 'lot_log' AS source, {sqlf.trim('machine')} AS spelling, count(*) AS rows FROM lot_log GROUP BY 2
  UNION ALL SELECT 'stop_log', {sqlf.trim('machine')}, count(*) FROM stop_log GROUP BY 2
  UNION ALL SELECT 'part_standards', {sqlf.trim('machine')}, count(*) FROM part_standards GROUP BY 2
  UNION ALL SELECT 'injection_log', coalesce(r.machine, t.m), count(*)
    FROM (SELECT {sqlf.trim('machine')} AS m FROM injection_log) t
    LEFT JOIN (SELECT log_alias, min(machine) AS machine FROM machine_roster WHERE log_alias IS NOT NULL GROUP BY 1) r
      ON r.log_alias = t.m GROUP BY 2),
n AS (SELECT *, regexp_replace(upper(spelling), '{sqlf.WS}', '', 'g') AS normalised FROM s),
r AS (SELECT regexp_replace(upper(machine), '{sqlf.WS}', '', 'g') AS normalised, min(machine) AS roster_machine
      FROM machine_roster GROUP BY 1)
SELECT n.source, n.spelling, n.rows, n.normalised, r.roster_machine, coalesce(n.spelling = r.roster_machine, false) AS exact
FROM n LEFT JOIN r ON r.normalised = n.normalised"""
