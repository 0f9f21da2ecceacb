"""Report shaping: OEE rows → formatted cells with their sheet positions.

A report tab holds one block per machine: a title row '--- name ---', a
header row ('Métrica' and the day labels), nine metric rows and two blank
rows, so block k starts on row 1 + 13k.  Cells are a long DataFrame
(sheet, machine, metric, label, value, sheet_row, sheet_col); a sink can
write them partitioned by sheet.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.config import DEFAULT_CONFIG, PlantConfig
from plantflow.functions.formatting import count_cell, day_label, hours_cell, percent_cell

# Report metric, the OEE column it shows, and its cell format.
METRIC_SOURCES = (
    ("OEE", "oee", "pct"),
    ("Disponibilidad", "availability", "pct"),
    ("Calidad", "quality", "pct"),
    ("Rendimiento", "performance", "pct"),
    ("CANT. NO CONFORMES", "rejects", "count"),
    ("CANT. REAL", "qty", "count"),
    ("Tiempo Neto [h]", "net_h", "hours"),
    ("Tiempo de parada [h]", "stop_h", "hours"),
    ("Tiempo restante [h]", "remaining_h", "hours"),
)
CELL_COLUMNS = ("sheet", "machine", "metric", "label", "value", "sheet_row", "sheet_col")
_FORMATS = {"pct": percent_cell, "count": count_cell, "hours": hours_cell}


def metric_cells(oee: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot OEE rows (with sheet, block and day_idx) into one formatted cell per metric.

    Each metric has its own format, so the unpivot is an explode of
    (metric, index, text) structs rather than a typed ``unpivot``.  Columns in ``by`` are kept, in front.
    """
    entries = [F.struct(F.lit(name).alias("metric"), F.lit(i).alias("m"), _FORMATS[kind](F.col(src)).alias("value"))
               for i, (name, src, kind) in enumerate(METRIC_SOURCES)]
    x = oee.select(*by, "sheet", "machine", "block", "day_idx", "day",
                   F.explode(F.array(*entries)).alias("c"))
    return x.select(
        *by, "sheet", "machine", "c.metric",
        day_label("day", cfg.weekday_letters).alias("label"),
        "c.value",
        (F.lit(3) + F.col("block") * cfg.block_rows + F.col("c.m")).cast("int").alias("sheet_row"),
        (F.lit(2) + F.col("day_idx")).cast("int").alias("sheet_col"),
    )


def frame_cells(cells: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Title, header and metric-name cells that surround each machine block.

    Derived from the value cells, so a tab has frame rows only for the
    machines it shows.
    """
    blocks = cells.select("sheet", "machine", ((F.col("sheet_row") - 3) / cfg.block_rows).cast("int").alias("block"),
                          "label", "sheet_col").distinct()
    top = F.lit(1) + F.col("block") * cfg.block_rows
    titles = (blocks.select("sheet", "machine", "block").distinct()
              .select("sheet", "machine", F.lit(None).cast("string").alias("metric"), F.lit(None).cast("string").alias("label"),
                      F.concat(F.lit("--- "), F.col("machine"), F.lit(" ---")).alias("value"),
                      top.cast("int").alias("sheet_row"), F.lit(1).alias("sheet_col")))
    header_first = (blocks.select("sheet", "machine", "block").distinct()
                    .select("sheet", "machine", F.lit(None).cast("string").alias("metric"),
                            F.lit(None).cast("string").alias("label"), F.lit("Métrica").alias("value"),
                            (top + 1).cast("int").alias("sheet_row"), F.lit(1).alias("sheet_col")))
    header_days = blocks.select("sheet", "machine", F.lit(None).cast("string").alias("metric"), "label",
                                F.col("label").alias("value"), (top + 1).cast("int").alias("sheet_row"),
                                F.col("sheet_col").cast("int").alias("sheet_col"))
    names = (cells.select("sheet", "machine", "metric", "sheet_row").distinct()
             .select("sheet", "machine", "metric", F.lit(None).cast("string").alias("label"),
                     F.col("metric").alias("value"), "sheet_row", F.lit(1).alias("sheet_col")))
    return titles.unionByName(header_first).unionByName(header_days).unionByName(names)


def sheet_grid(cells: DataFrame, cfg: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """All non-blank cells of the tabs, value cells and frame, as (sheet, sheet_row, sheet_col, value)."""
    return (cells.select(*CELL_COLUMNS).unionByName(frame_cells(cells, cfg))
            .select("sheet", "sheet_row", "sheet_col", "value"))
