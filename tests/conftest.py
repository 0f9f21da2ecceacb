import os
import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

FEEDS = ("lot_log", "stop_log", "part_standards", "injection_log", "machine_roster")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def frames_equal(spark_rows, cols, duck_df: pd.DataFrame, rel=1e-9):
    """Compare a Spark result with a DuckDB result as multisets of rows, floats with tolerance."""
    left = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_rows), key=repr)
    right_rows = duck_df[list(cols)].astype(object).where(pd.notna(duck_df[list(cols)]), None).itertuples(index=False)
    right = sorted((tuple(_norm(v.date() if hasattr(v, "date") and c in ("day", "first_day", "last_day", "month", "week")
                               and not isinstance(v, str) else v) for v, c in zip(r, cols)) for r in right_rows),
                   key=repr)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        for x, y, c in zip(a, b, cols):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (c, a, b)
            else:
                assert x == y, (c, a, b)
