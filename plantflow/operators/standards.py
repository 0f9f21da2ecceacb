"""The part standards sheet: typed rates and the valid (first) row per standard key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.functions.keys import standard_key
from plantflow.functions.numbers import to_comma_number
from plantflow.functions import sql_fragments as sqlf


def with_standard_key(standards: DataFrame) -> DataFrame:
    return standards.withColumn("standard_key", standard_key("machine", "part_code"))


def standards_typed(standards: DataFrame) -> DataFrame:
    """One row per sheet row: key, comma-read rates, and whether it is the key's first row.

    The first row number per key is a grouped minimum joined back (combined
    map-side), so a key repeated on many rows never gathers them in one task.
    """
    keyed = with_standard_key(standards)
    first_no = keyed.groupBy("standard_key").agg(F.min("row_no").alias("_first"))
    return keyed.join(first_no, "standard_key").select(
        "row_no", "standard_key", "part_name",
        to_comma_number("gph").alias("gph"),
        to_comma_number("mul").alias("mul"),
        to_comma_number("divisor").alias("divisor"),
        (F.col("row_no") == F.col("_first")).alias("first"),
    )


def first_standard_rows(standards: DataFrame) -> DataFrame:
    """The lowest-row_no sheet row per standard key, raw texts kept, with the key's row count."""
    keyed = with_standard_key(standards)
    first = F.min_by(F.struct("row_no", "part_name", "gph", "mul", "divisor"), F.col("row_no"))
    return (keyed.groupBy("standard_key")
            .agg(first.alias("s"), F.count(F.lit(1)).alias("rows"))
            .select("standard_key", "s.row_no", "s.part_name", "s.gph", "s.mul", "s.divisor", "rows"))


def standards_first(standards: DataFrame) -> DataFrame:
    """Valid standard per key, typed, with how many sheet rows share the key."""
    f = first_standard_rows(standards)
    return f.select(
        "standard_key", "row_no", "part_name",
        to_comma_number("gph").alias("gph"),
        to_comma_number("mul").alias("mul"),
        to_comma_number("divisor").alias("divisor"),
        "rows",
    )


def standards_conflicts(standards: DataFrame) -> DataFrame:
    """Keys listed more than once whose typed gph or mul values disagree."""
    t = standards_typed(standards)
    first = F.min_by(F.struct("row_no", "gph", "mul"), F.col("row_no"))
    g = t.groupBy("standard_key").agg(
        F.count(F.lit(1)).alias("rows"), first.alias("f"),
        F.min("gph").alias("min_gph"), F.max("gph").alias("max_gph"),
        F.min("mul").alias("min_mul"), F.max("mul").alias("max_mul"),
    )
    return (g.filter((F.col("rows") >= 2) & ((F.col("min_gph") != F.col("max_gph")) |
                                             (F.col("min_mul") != F.col("max_mul"))))
            .select("standard_key", "rows",
                    F.col("f.row_no").alias("first_row_no"),
                    F.col("f.gph").alias("first_gph"), F.col("f.mul").alias("first_mul"),
                    "min_gph", "max_gph", "min_mul", "max_mul"))


# Reference SQL (DuckDB) of standards_first, for tests.
STANDARDS_FIRST_SQL = f"""SELECT standard_key, row_no, part_name, {sqlf.comma_num('gph')} AS gph,
  {sqlf.comma_num('mul')} AS mul, {sqlf.comma_num('divisor')} AS divisor, rows
FROM (SELECT *, {sqlf.squeeze('machine')} || {sqlf.squeeze('part_code')} AS standard_key,
        row_number() OVER (PARTITION BY {sqlf.squeeze('machine')} || {sqlf.squeeze('part_code')} ORDER BY row_no) AS rn,
        count(*) OVER (PARTITION BY {sqlf.squeeze('machine')} || {sqlf.squeeze('part_code')}) AS rows
      FROM part_standards)
WHERE rn = 1"""

STANDARDS_TYPED_SQL = f"""SELECT row_no, standard_key, part_name, {sqlf.comma_num('gph')} AS gph,
  {sqlf.comma_num('mul')} AS mul, {sqlf.comma_num('divisor')} AS divisor,
  row_no = min(row_no) OVER (PARTITION BY standard_key) AS first
FROM (SELECT *, {sqlf.squeeze('machine')} || {sqlf.squeeze('part_code')} AS standard_key FROM part_standards)"""
