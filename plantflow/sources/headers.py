"""Resolve a raw export's header row to the fixed feed schema.

Spreadsheet exports name their columns in Spanish, with or without
accents, in any case and sometimes twice.  Resolution works on the header
names only (never on the rows): the first column whose normalised name
matches a synonym wins, repeated names keep their first column, the stop
export's seconds stand in the first column that names them in part, and missing optional
measures are added as empty text.  A missing required column raises an
error that names it.
"""

from __future__ import annotations

import unicodedata
from typing import Dict, List, Sequence, Tuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.sources.feeds import FEED_SCHEMAS

# Raw spreadsheet headers accepted for each feed column, in priority order.
HEADER_SYNONYMS: Dict[str, Dict[str, Tuple[str, ...]]] = {
    "lot_log": {
        "day": ("Fecha Inicio", "Fecha", "FECHA"),
        "machine": ("Maquina", "Máquina", "MÁQUINA", "MAQUINA"),
        "part_code": ("Pieza",),
        "qty": ("Cantidad Real",),
        "net_s": ("Tiempo Neto",),
        "process_s": ("Tiempo de Proceso",),
        "planned_stops": ("Paradas Planificadas",),
        "unplanned_stops": ("Paradas No Planificadas",),
        "short_stops": ("Paradas Cortas",),
        "setup": ("Setup Real",),
    },
    "stop_log": {
        "start": ("Inicio",),
        "machine": ("Nombre Maquina",),
        "recipe": ("Receta",),
        "message": ("Descripcion Mensaje",),
    },
    "part_standards": {
        "machine": ("Máquina", "MÁQUINA"),
        "part_code": ("CodigodePieza",),
        "part_name": ("Pieza",),
        "gph": ("GPH",),
        "mul": ("MUL",),
        "divisor": ("DIV",),
    },
    "injection_log": {
        "day": ("FECHA",),
        "machine": ("MÁQUINA", "MAQUINA"),
        "part_name": ("PIEZA",),
        "operator_id": ("ID OPERARIO",),
        "rejects": ("CANT. NO CONFORMES",),
        "shots": ("CANT. DE GOLPES INYECCIÓN",),
        "cavities": ("CANT. BOCAS",),
        "logged_qty": ("CANT. SUB DIARIA",),
        "logged_qty_real": ("CANT SUB DIARIA REAL",),
        "shift": ("TURNO",),
        "notes": ("OBSERVACIONES",),
    },
}
# Columns a feed cannot do without.
REQUIRED = {
    "lot_log": ("day", "machine", "part_code", "qty", "net_s"),
    "stop_log": ("start", "machine", "recipe", "seconds"),
    "part_standards": ("machine", "part_code", "part_name", "gph", "mul", "divisor"),
    "injection_log": ("day", "machine", "part_name"),
}
# The first header with one of these in it heads the stop export's seconds.
SECONDS_HINTS = ("segundo", "cantidad")


class MissingColumnError(ValueError):
    pass


def normalise_header(h: str) -> str:
    """Trimmed, case-folded, accents removed, inner white space collapsed."""
    d = unicodedata.normalize("NFKD", h.strip().casefold())
    return " ".join("".join(c for c in d if not unicodedata.combining(c)).split())


def header_mapping(feed: str, headers: Sequence[str]) -> List[Tuple[int, str, str]]:
    """(position, raw header, feed column) for every resolved column of a header row."""
    norm = [normalise_header(h) for h in headers]
    taken: Dict[str, int] = {}
    if feed == "stop_log":
        taken = {"seconds": i for i, h in reversed(list(enumerate(norm))) if any(s in h for s in SECONDS_HINTS)}
    for col, names in HEADER_SYNONYMS[feed].items():
        for n in names:
            hits = [i for i, h in enumerate(norm) if h == normalise_header(n) and i not in taken.values()]
            if hits:
                taken[col] = hits[0]
                break
    for c in FEED_SCHEMAS[feed].fieldNames():
        if c not in taken and c in headers and c not in HEADER_SYNONYMS[feed] and c != "seconds":
            taken[c] = list(headers).index(c)
    missing = [c for c in REQUIRED[feed] if c not in taken]
    if missing:
        raise MissingColumnError(f"{feed}: no column for {', '.join(missing)}")
    return sorted((i, headers[i], c) for c, i in taken.items())


def resolve_headers(raw: DataFrame, feed: str) -> DataFrame:
    """Select and rename a raw export's columns into the feed's fixed schema, by position."""
    return resolve_positions(raw.toDF(*[f"_c{i}" for i in range(len(raw.columns))]), raw.columns, feed)


def resolve_positions(by_pos: DataFrame, headers: Sequence[str], feed: str, kept: Sequence[str] = ()) -> DataFrame:
    """The same for columns named ``_c0``, ``_c1`` and so on, with the header row given apart; ``kept`` columns stay."""
    picked = {c: F.col(f"_c{i}") for i, _, c in header_mapping(feed, headers)}
    out = []
    for f in FEED_SCHEMAS[feed].fields:
        src = picked.get(f.name)
        out.append((src if src is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return by_pos.select(*out, *kept)
