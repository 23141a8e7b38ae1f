"""Replace a published table whole or not at all, and read a few rows back.

On a catalog with transactional tables (Iceberg, Delta) ``createOrReplace`` is
one atomic commit.  The built-in session catalog cannot replace a table that
way, so there the published name is a view of a snapshot: the result is first
written in full to a new folder under the shared folder, and only then is the
view pointed at it, in one catalog operation that also changes its columns.  A
run that stops at any point leaves at most an unreferenced snapshot folder;
readers see the previous result or the new one, and a rerun needs no cleanup.  Earlier snapshots are kept, as a lakehouse keeps old snapshots until
they are expired by a separate maintenance job.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from voltmetrics.session import shared_dir

log = logging.getLogger(__name__)


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def run_id() -> str:
    """Sortable, unique id of one write."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _replace_v2(df: DataFrame, name: str) -> bool:
    try:
        df.writeTo(name).createOrReplace()
        return True
    except AnalysisException as exc:
        if "REPLACE TABLE" in str(exc) or "UNSUPPORTED_FEATURE" in str(exc):
            return False
        raise


def files(folder: str) -> str:
    """The Parquet files of ``folder``, as a table in a SQL statement."""
    return f"parquet.`{folder.replace('`', '``')}`"


def show_as(spark: SparkSession, name: str, query: str) -> None:
    """Make ``name`` a view of ``query``, at once and whatever it was before.

    A real table of that name, made by some other means, steps aside first and
    is kept.  That happens once; only if a run stops right there is the name
    missing until the next run.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        aside = f"{name}_until_{run_id()}".replace("-", "_")
        spark.sql(f"ALTER TABLE {quote(name)} RENAME TO {quote(aside)}")
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {query}")


def publish_table(df: DataFrame, name: str, root: str | None = None,
                  use_v2: bool = True) -> str:
    """Replace table ``name`` with ``df``; a write error propagates and stops the job.

    Returns the location of the new snapshot (or the table name for a V2 catalog).
    """
    spark = df.sparkSession
    if use_v2 and _replace_v2(df, name):
        return name
    base = (root or f"{shared_dir(spark)}/published").rstrip("/")
    snapshot = f"{base}/{name.replace('.', '/')}/snapshot={run_id()}"
    df.write.mode("errorifexists").parquet(snapshot)
    show_as(spark, name, f"SELECT * FROM {files(snapshot)}")
    return snapshot


def preview_table(spark: SparkSession, name: str, schema: T.StructType, n: int = 5) -> DataFrame:
    """Up to ``n`` rows of a published table, as a check that it reads back.

    A failure is logged and gives an empty result; it never stops the run.
    """
    try:
        rows = spark.table(name).limit(n).collect()
        return spark.createDataFrame(rows, schema)
    except Exception as exc:
        log.warning("could not read back %s: %s", name, exc)
        return spark.createDataFrame([], schema)
