"""A SparkSession set up for the plant jobs (used by the command line and tests).

Adaptive execution re-plans joins from measured sizes (broadcasting the
small standards and roster sides, splitting skewed partitions) and
coalesces the many small shuffle partitions a short report produces.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "plantflow",
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """In local mode every task runs inside the driver JVM, so its heap is the
    executors' memory; the 1 GB default makes eight parsing threads spend
    their time in garbage collection."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.driver.memory", driver_memory)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()
