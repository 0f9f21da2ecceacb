"""DuckDB expression templates mirroring the cleaning rules, for reference SQL.

The reference queries restate each rule in a second engine's SQL so tests
can compare the Spark plans against an independent computation.  RE2's
``\\s`` is ASCII only, so the white-space class spells out the Unicode
separators, NEL, VT and U+001C..U+001F.
"""

WS = r"[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]"
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '^{WS}+|{WS}+$', '', 'g')"


def num(x: str) -> str:
    t = trim(x)
    return f"coalesce(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END, 0.0)"


def comma_num(x: str) -> str:
    return num(f"replace({trim(x)}, ',', '.')")


def strict_dmy(x: str) -> str:
    t = trim(x)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END")


def dmy_or_ymd(x: str) -> str:
    t = trim(x)
    return (f"coalesce({strict_dmy(x)}, CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")


_STAMP = r"([0-9/-]+)( ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?)?"


def stop_day(x: str) -> str:
    t = trim(x)
    dp = f"regexp_extract({t}, '^{_STAMP}$', 1)"
    hh = f"TRY_CAST(regexp_extract({t}, '^{_STAMP}$', 3) AS INT)"
    mm = f"TRY_CAST(regexp_extract({t}, '^{_STAMP}$', 4) AS INT)"
    ss = f"coalesce(TRY_CAST(regexp_extract({t}, '^{_STAMP}$', 6) AS INT), 0)"
    has_time = f"(regexp_extract({t}, '^{_STAMP}$', 2) <> '')"

    def g(shape, fmt):
        return f"CASE WHEN regexp_full_match({dp}, '{shape}') THEN CAST(try_strptime({dp}, '{fmt}') AS DATE) END"
    d = ("coalesce(" + g("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y") + ", "
         + g("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d") + ", "
         + g("[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", "%d/%m/%y") + ", "
         + g("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y") + ")")
    return (f"CASE WHEN regexp_full_match({t}, '{_STAMP}') AND (NOT {has_time} OR ({hh} < 24 AND {mm} < 60 AND {ss} < 60)) "
            f"THEN {d} END")


def code_key(x: str) -> str:
    return f"replace(upper({trim(x)}), ' ', '')"


def event_key(day: str, m: str, p: str) -> str:
    return f"(coalesce(strftime({day}, '%Y-%m-%d'), 'NaT') || '_' || {code_key(m)} || '_' || {code_key(p)})"


def squeeze(x: str) -> str:
    return f"regexp_replace(upper(coalesce({x}, '')), '[\\s\\p{{Z}}\\x{{85}}\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{200b}}]', '', 'g')"


def hours(x: str) -> str:
    return f"(CASE WHEN {x} > 0 THEN round_even({x} / 3600.0 * 100.0, 0) / 100.0 ELSE 0.0 END)"


LOT_MEASURES = ("qty", "net_s", "process_s", "planned_stops", "unplanned_stops", "short_stops", "setup")


def lot_summary_cte() -> str:
    """CTEs lot_typed and lot_summary (one row per kept day, machine, part code)."""
    measures = ",\n    ".join(f"{num(m)} AS {m}" for m in LOT_MEASURES)
    sums = ",\n    ".join(
        f"least(sum({m}), 32400.0) AS {m}" if m == "process_s" else f"sum({m}) AS {m}" for m in LOT_MEASURES)
    return f"""lot_typed AS (
  SELECT {strict_dmy('day')} AS day, {trim('machine')} AS machine, {trim('part_code')} AS part_code,
    {measures}
  FROM lot_log
),
lot_summary AS (
  SELECT {event_key('day', 'machine', 'part_code')} AS event_key, day, machine, part_code,
    {sums}
  FROM lot_typed WHERE qty > 0 AND net_s > 0 AND day IS NOT NULL
  GROUP BY day, machine, part_code
)"""


def stop_kept_cte() -> str:
    """CTE stop_kept: kept stop rows with day, machine key parts, reason and event key."""
    return f"""stop_kept AS (
  SELECT * FROM (
    SELECT {stop_day('start')} AS day, {trim('machine')} AS machine, {trim('recipe')} AS recipe,
      {num('seconds')} AS seconds, {trim('message')} AS reason
    FROM stop_log)
  WHERE seconds < 23400
)"""


def enriched_cte() -> str:
    """CTEs up to enriched: the detail table without the reason map."""
    return f"""{lot_summary_cte()},
{stop_kept_cte()},
stop_sum AS (
  SELECT {event_key('day', 'machine', 'recipe')} AS event_key, sum(seconds) AS stop_s
  FROM stop_kept GROUP BY 1
),
std_first AS (
  SELECT standard_key, part_name, gph, mul, divisor FROM (
    SELECT {squeeze('machine')} || {squeeze('part_code')} AS standard_key, part_name, gph, mul, divisor,
      row_number() OVER (PARTITION BY {squeeze('machine')} || {squeeze('part_code')} ORDER BY row_no) AS rn
    FROM part_standards) WHERE rn = 1
),
enriched AS (
  SELECT l.event_key, l.day, l.machine, replace(l.part_code, ' ', '') AS part_code,
    l.qty, l.net_s, l.process_s, l.planned_stops, l.unplanned_stops, l.short_stops, l.setup,
    {hours('coalesce(s.stop_s, 0.0)')} AS stop_h,
    {squeeze('l.machine')} || {squeeze("replace(l.part_code, ' ', '')")} AS standard_key,
    t.gph, t.mul, t.divisor, t.part_name,
    strftime(l.day, '%Y-%m-%d') || '_' || replace(l.machine, ' ', '') || '_' ||
      coalesce(replace(regexp_replace(t.part_name, '^{WS}+|{WS}+$', '', 'g'), ' ', ''), CASE WHEN t.standard_key IS NULL THEN 'nan' ELSE '' END) AS injection_key
  FROM lot_summary l
  LEFT JOIN stop_sum s ON s.event_key = l.event_key
  LEFT JOIN std_first t ON t.standard_key = {squeeze('l.machine')} || {squeeze("replace(l.part_code, ' ', '')")}
)"""


def machine_day_cte(source: str = "enriched") -> str:
    """CTE machine_day: the OEE roll-up and measures per (machine, day) of ``source``."""
    return f"""rolled AS (
  SELECT machine, day, sum(qty) AS qty, sum(net_s) AS net_s, sum(process_s) AS process_s,
    sum(CAST(round_even(stop_h * 100.0, 0) AS BIGINT)) / 100.0 AS raw_stop_h,
    avg({comma_num('gph')}) AS gph_mean, avg({comma_num('mul')}) AS mul_mean
  FROM {source} GROUP BY machine, day
),
machine_day AS (
  SELECT machine, day, qty, net_s, process_s,
    net_s / 3600.0 AS net_h,
    CASE WHEN raw_stop_h > 24 THEN raw_stop_h / 3600.0 ELSE raw_stop_h END AS stop_h,
    CASE WHEN process_s > 0 THEN net_s / process_s ELSE 0.0 END AS availability,
    CASE WHEN gph_mean > 0 AND mul_mean > 0 AND net_s / 3600.0 > 0
         THEN ((qty / mul_mean) / (net_s / 3600.0)) / gph_mean ELSE 0.0 END AS performance
  FROM rolled
)"""


def injection_unified_cte() -> str:
    """CTEs log_grouped and unified: the log per injection key joined to the detail rows."""
    counters = ",\n    ".join(f"{num(c)} AS {c}" for c in ("rejects", "shots", "cavities", "logged_qty", "logged_qty_real"))
    return f"""log_typed AS (
  SELECT t.row_no, {dmy_or_ymd('t.day')} AS day, coalesce(r.machine, t.m) AS machine, t.part_name, t.operator_id,
    {counters}
  FROM (SELECT *, {trim('machine')} AS m FROM injection_log) t
  LEFT JOIN (SELECT log_alias, min(machine) AS machine FROM machine_roster
             WHERE log_alias IS NOT NULL GROUP BY 1) r ON r.log_alias = t.m
),
log_keyed AS (
  SELECT *, strftime(day, '%Y-%m-%d') || '_' || replace(machine, ' ', '') || '_' || replace({trim('part_name')}, ' ', '')
    AS injection_key
  FROM log_typed WHERE day IS NOT NULL
),
log_grouped AS (
  SELECT injection_key, min(day) AS day, arg_min(machine, row_no) AS machine, sum(logged_qty) AS logged_qty
  FROM log_keyed GROUP BY injection_key
),
unified AS (
  SELECT g.injection_key, g.day, g.machine, g.logged_qty, e.net_s, e.process_s, e.stop_h, e.gph, e.mul
  FROM log_grouped g LEFT JOIN enriched e ON e.injection_key = g.injection_key
)"""


def stop_started_at(x: str) -> str:
    """Full start timestamp (midnight without a time) when :func:`stop_day` is not null."""
    t = trim(x)
    hh = f"coalesce(TRY_CAST(regexp_extract({t}, '^{_STAMP}$', 3) AS INT), 0)"
    mm = f"coalesce(TRY_CAST(regexp_extract({t}, '^{_STAMP}$', 4) AS INT), 0)"
    ss = f"coalesce(TRY_CAST(regexp_extract({t}, '^{_STAMP}$', 6) AS INT), 0)"
    return (f"CASE WHEN {stop_day(x)} IS NOT NULL THEN CAST(CAST({stop_day(x)} AS TIMESTAMP) "
            f"+ to_seconds({hh} * 3600 + {mm} * 60 + {ss}) AS TIMESTAMP) END")


def stop_typed_cte() -> str:
    """CTE stop_typed: every stop row typed, with event key and keep flag."""
    return f"""stop_typed AS (
  SELECT day, started_at, machine, recipe, seconds, reason, exported_at,
    {event_key('day', 'machine', 'recipe')} AS event_key, seconds < 23400 AS kept
  FROM (SELECT {stop_day('start')} AS day, {stop_started_at('start')} AS started_at,
          {trim('machine')} AS machine, {trim('recipe')} AS recipe, {num('seconds')} AS seconds,
          {trim('message')} AS reason, exported_at
        FROM stop_log)
)"""


def log_typed_cte() -> str:
    """CTE log_rows: every operator-log row typed (aliased machine, day, counters, key)."""
    counters = ",\n    ".join(f"{num(c)} AS {c}" for c in ("rejects", "shots", "cavities", "logged_qty", "logged_qty_real"))
    return f"""log_rows AS (
  SELECT *, CASE WHEN day IS NOT NULL THEN strftime(day, '%Y-%m-%d') || '_' || replace(machine, ' ', '') || '_'
              || replace({trim('part_name')}, ' ', '') END AS injection_key
  FROM (SELECT t.row_no, t.entered_at, {dmy_or_ymd('t.day')} AS day, coalesce(r.machine, t.m) AS machine,
          t.part_name, t.operator_id, t.shift, {counters}
        FROM (SELECT *, {trim('machine')} AS m FROM injection_log) t
        LEFT JOIN (SELECT log_alias, min(machine) AS machine FROM machine_roster
                   WHERE log_alias IS NOT NULL GROUP BY 1) r ON r.log_alias = t.m)
)"""
