"""Plant settings: thresholds, shift length, report calendar and layout."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime


@dataclass(frozen=True)
class PlantConfig:
    # Summed process seconds of one lot group are capped at nine hours.
    process_cap_s: float = 32400.0
    # Lots need net running time strictly above this many seconds.
    min_net_s: float = 0.0
    # Stops of this many seconds or more (6.5 h) are discarded.
    max_stop_s: float = 23400.0
    # Shift length in hours, for the remaining-time balance.
    shift_h: float = 9.0
    # A machine-day stop total above this is taken for seconds and divided by 3600.
    stop_unit_threshold_h: float = 24.0
    # Report clock: plant time zone and the hour from which today is reported.
    zone: str = "America/Argentina/Buenos_Aires"
    cutoff_hour: int = 17
    # Business days in the daily and the weekly report.
    daily_days: int = 2
    weekly_days: int = 5
    # Report run time, as plant-local wall-clock time.
    as_of: datetime = datetime(2026, 2, 27, 18, 0, 0)
    # Sheet that holds the injection machines, and the weekly tab.
    injection_sheet: str = "INYECCION"
    weekly_sheet: str = "Resumen Semanal"
    # Daily report tabs, in publishing order.
    daily_sheets: tuple = ("INYECCION", "B", "AC", "H1", "Extrusora")
    # Report metric names, in the order they are printed.
    metrics: tuple = field(default=(
        "OEE", "Disponibilidad", "Calidad", "Rendimiento",
        "CANT. NO CONFORMES", "CANT. REAL",
        "Tiempo Neto [h]", "Tiempo de parada [h]", "Tiempo restante [h]",
    ))
    # Weekday letters for day labels, Monday to Friday.
    weekday_letters: str = "LMXJV"
    # Rows taken by one machine block in a report tab: title, header, 9 metrics, 2 blank rows.
    block_rows: int = 13


DEFAULT_CONFIG = PlantConfig()
