"""Header resolution report: which raw column feeds which schema column, and how full it is."""

from __future__ import annotations

from typing import Dict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.text import trim_text
from plantflow.sources.headers import header_mapping, resolve_headers


def resolution_report(spark: SparkSession, raw_feeds: Dict[str, DataFrame]) -> DataFrame:
    """One row per resolved column: position, raw header, feed column, rows, non-blank cells."""
    out = None
    for feed, raw in raw_feeds.items():
        resolved = resolve_headers(raw, feed)
        mapping = {c: (i, h) for i, h, c in header_mapping(feed, raw.columns)}
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in mapping:
            aggs.append(F.count(F.when(trim_text(F.col(c).cast("string")) != "", 1)).alias(c))
        counts = resolved.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(mapping[c][0]).alias("position"), F.lit(mapping[c][1]).alias("raw_header"),
                     F.lit(c).alias("column_name"), F.col(c).alias("non_blank")) for c in mapping]))
        part = counts.select(F.lit(feed).alias("table_name"), F.col("_rows").alias("rows"), stack.alias("m")).select(
            "table_name", "m.position", "m.raw_header", "m.column_name", "rows", "m.non_blank")
        out = part if out is None else out.unionByName(part)
    return out
