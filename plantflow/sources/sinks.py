"""Sinks: whole-table replacement and per-partition replacement.

Spark's file committer stages task output and commits it when the job
succeeds, so a rerun after a failed run simply replaces the table again.
Report tabs are partitions of one table (``sheet=…``) written with dynamic
partition overwrite: a run replaces exactly the tabs it has rows for and
leaves the others untouched.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

# CSV as spreadsheets write it: header row, doubled quotes, padding kept.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", order_by: Sequence[str] = (),
                partition_by: Sequence[str] = ()) -> None:
    """Create or replace the whole table at ``path``; rows sorted by ``order_by`` when given.

    With ``partition_by`` the table is laid out in one folder per value, so
    readers filtering on those columns skip the other folders.
    """
    out = df.orderBy(*order_by) if order_by else df
    w = out.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS)
    w.save(path)


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Replace only the partitions ``df`` has rows for; create the table if missing."""
    (df.write.mode("overwrite").format(fmt)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).save(path))
