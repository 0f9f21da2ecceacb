"""Quarantine tables: rows that the cleaning rules drop, kept with the reason.

A table has one folder for each import (``batch=…``), which is replaced whole.  Importing again, also after a run
that stopped midway, leaves each rejected row in the table once for every time that it stands in the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantflow.sources.sinks import write_table


def write_batch(rows: DataFrame, table: str, batch: str) -> DataFrame:
    """Replace one import's rows of the table; returns them as stored."""
    write_table(rows, f"{table}/batch={batch}")
    return read_batch(rows.sparkSession, table, batch, rows.schema)


def read_batch(spark: SparkSession, table: str, batch: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{table}/batch={batch}")
