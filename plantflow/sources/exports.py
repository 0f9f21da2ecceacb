"""Import the plant's spreadsheet exports, as downloaded, into feed tables.

An export is a folder of delimited text files (or one file) with the original headers and text cells.  It has no
row numbers: a row's place in the sheet is its place in its file, and files follow each other by name.  The
place is noted while the files are read, so numbering needs no sort of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.sources.feeds import FEED_SCHEMAS, Feeds
from plantflow.sources.headers import MissingColumnError, header_mapping, resolve_positions
from plantflow.sources.sinks import CSV_OPTIONS, write_table

#: Feeds whose row order matters.
NUMBERED = ("part_standards", "injection_log")


def read_headers(spark: SparkSession, path: str) -> list[str]:
    """The first row of an export, blank headers included."""
    first = spark.read.options(**{**CSV_OPTIONS, "header": False}).csv(path).first()
    return [x or "" for x in first] if first else []


def _rows(spark: SparkSession, path: str, feed: str, headers: list[str]) -> DataFrame:
    """The export's rows in the feed's columns, with their file and their place in the order of reading."""
    cells = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(headers))])
    raw = spark.read.schema(cells).options(**CSV_OPTIONS).csv(path)  # the given schema takes the place of the header row
    placed = raw.select("*", F.col("_metadata.file_path").alias("sheet_file"), F.monotonically_increasing_id().alias("sheet_place"))
    return resolve_positions(placed, headers, feed, ("sheet_file", "sheet_place"))


def with_sheet_order(rows: DataFrame) -> DataFrame:
    """Set ``row_no`` to each row's number in the sheet, from 1; one row per file is all that is sorted."""
    files = rows.groupBy("sheet_file").agg(F.min("sheet_place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("sheet_file")) - F.col("n") - F.col("first") + 1
    return rows.join(files.select("sheet_file", before.alias("offset")), "sheet_file").withColumn("row_no", F.col("sheet_place") + F.col("offset"))


def import_exports(spark: SparkSession, exports: Mapping[str, str], roster: DataFrame, out_dir: str) -> Feeds:
    """Write each export (feed name → path) as a feed table with its fixed text schema, and read the tables back.

    All headers are resolved first: if required columns are missing, one error names them all and nothing is written.
    """
    headers, missing = {feed: read_headers(spark, path) for feed, path in exports.items()}, []
    for feed, names in headers.items():
        try:
            header_mapping(feed, names)
        except MissingColumnError as e:
            missing.append(str(e))
    if missing:
        raise MissingColumnError("; ".join(missing))
    tables = {}
    for feed, path in exports.items():
        rows = _rows(spark, path, feed, headers[feed])
        write_table(rows, f"{out_dir}/{feed}")
        stored = spark.read.schema(rows.schema).parquet(f"{out_dir}/{feed}")
        tables[feed] = (with_sheet_order(stored) if feed in NUMBERED else stored).select(*FEED_SCHEMAS[feed].fieldNames())
    return Feeds(lots=tables["lot_log"], stops=tables["stop_log"], standards=tables["part_standards"], injection=tables["injection_log"], roster=roster)
