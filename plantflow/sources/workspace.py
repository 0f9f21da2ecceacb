"""Where jobs keep state: the cluster's shared checkpoint folder.

Jobs that cut lineage, keep streaming checkpoints or stage tables use the
folder named by ``spark.checkpoint.dir``.  Only a local session without
that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="run-plantflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d


def _local(path: str) -> str | None:
    """The local path of a ``file:`` URI or a plain path; None for remote file systems."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return parsed.path
    return None


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    base = shared_dir(spark)
    local = _local(base)
    if local is None:
        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    path = os.path.join(local, f"{name}-{uuid.uuid4().hex[:12]}")
    os.makedirs(path, exist_ok=True)
    return path


def written(frame: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back.

    Cuts lineage, and later joins plan by the table's measured size.
    """
    path = f"{run_dir(frame.sparkSession, name)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
