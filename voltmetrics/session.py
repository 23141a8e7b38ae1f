"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for.  Adaptive execution re-plans joins and
# coalesces small shuffle partitions at runtime; skew-join splitting guards
# the hot feeder and the hot charge unit.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged tables, the same in every session.

    This is the folder named by ``spark.checkpoint.dir``.  If only
    ``SparkContext.setCheckpointDir`` was called, it is the folder given there:
    Spark reports a random folder below it that changes with every session, so
    state kept there would be lost on a restart.  Only a local session with
    neither gets a fresh temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not configured and current:
        configured = os.path.dirname(current.rstrip("/"))
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="voltmetrics-")
    if not current:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")
