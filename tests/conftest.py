"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from voltmetrics import schemas

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="voltmetrics-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("voltmetrics-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in schemas.SOURCES:
        path = os.path.join(directory, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001():
    return duck_for(sf_dir("sf0.01"))


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "NaN" if math.isnan(v) else f"{v:.8g}"))
        else:
            out.append((1, v.isoformat() if hasattr(v, "isoformat") else str(v)))
    return out


def _close(x, y, rel):
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-6)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return float(x) == float(y)
    return x == y


def assert_same_rows(spark_df, duck_con, sql, rel=1e-9):
    got = sorted((tuple(r) for r in spark_df.collect()), key=_sort_key)
    exp = sorted((tuple(r) for r in duck_con.execute(sql).fetchall()), key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for a, b in zip(got, exp):
        assert len(a) == len(b), (a, b)
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
