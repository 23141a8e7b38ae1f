"""Incremental refresh of the published extracts, safe to stop and rerun.

Both refreshes only ever add new folders; what is current is decided by a
small progress or manifest table written after the data, which is the commit
point.  A run that stops before its commit leaves an unreferenced folder that
no reader sees, and the rerun starts from the last commit.

* Readings are append-only at the source and carry their entry time
  (``date_saisie``), so a run adds the rows entered after the last committed
  entry time, late readings included, and records the new high-water mark.
* Incidents have no row key and may change or vanish, so the extract is kept
  split by start month.  Each run fingerprints every month (row count and an
  order-independent sum of row hashes), rewrites only months whose fingerprint
  changed into a new generation folder, and commits a manifest naming the
  current generation of every month.  A vanished month simply leaves the
  manifest.

Either table can be shown under its published name: a view that always reads
what was committed last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltmetrics.session import shared_dir
from voltmetrics.sinks.publish import files, quote, run_id, show_as
from voltmetrics.sources.extracts import live_readings_extract

PROGRESS_SCHEMA = "attempt string, lower timestamp_ntz, upper timestamp_ntz"
MANIFEST_SCHEMA = "start_month date, gen string, rows bigint, fingerprint decimal(38,0), run string"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def readings_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Committed rows of the incrementally refreshed readings table."""
    progress = read_or_empty(spark, f"{root}/_progress", PROGRESS_SCHEMA).select("attempt")
    data = read_or_empty(spark, f"{root}/data", schema.simpleString()[len("struct<"):-1]
                          .replace(":", " ") + ", attempt string")
    return data.join(F.broadcast(progress), "attempt").select(*schema.fieldNames())


def refresh_readings(spark: SparkSession, readings: DataFrame, root: str,
                     first_year: int = 2025) -> DataFrame:
    """Add to the table at ``root`` the live-extract rows entered since the last run."""
    progress = read_or_empty(spark, f"{root}/_progress", PROGRESS_SCHEMA)
    done = progress.agg(F.max("upper")).first()[0]
    new = readings if done is None else readings.where(F.col("date_saisie") > F.lit(done))
    upper = new.agg(F.max("date_saisie")).first()[0]
    extract = live_readings_extract(readings.limit(0), first_year)
    if upper is not None:
        attempt = run_id()
        batch = live_readings_extract(new.where(F.col("date_saisie") <= F.lit(upper)), first_year)
        batch.write.parquet(f"{root}/data/attempt={attempt}")
        spark.createDataFrame([(attempt, done, upper)], PROGRESS_SCHEMA).coalesce(1) \
            .write.parquet(f"{root}/_progress/run={attempt}")
    return readings_table(spark, root, extract.schema)


def show_readings_as(spark: SparkSession, name: str, root: str, columns: list[str]) -> DataFrame:
    """Show the refreshed readings at ``root`` as table ``name``."""
    show_as(spark, name, f"SELECT {', '.join(map(quote, columns))} FROM {files(f'{root}/data')} "
                         f"WHERE attempt IN (SELECT attempt FROM {files(f'{root}/_progress')})")
    return spark.table(name)


def show_incidents_as(spark: SparkSession, name: str, root: str, columns: list[str]) -> DataFrame:
    """Show the refreshed incident extract at ``root`` as table ``name``, month by month."""
    manifest = files(f"{root}/_manifest")
    current = f"SELECT start_month, gen FROM {manifest} WHERE run = (SELECT max(run) FROM {manifest})"
    show_as(spark, name, f"SELECT {', '.join(map(quote, columns))} FROM {files(f'{root}/months')} m "
                         f"LEFT SEMI JOIN ({current}) c ON m.start_month = c.start_month AND m.gen = c.gen")
    return spark.table(name)


def _fingerprints(extract: DataFrame) -> DataFrame:
    # A hash passes over nulls, so each column also says whether it is null.
    parts = [part for c in extract.columns for part in (F.col(c).isNull(), F.col(c))]
    row_hash = F.xxhash64(*parts).cast("decimal(20,0)")
    return (extract.groupBy(F.trunc(F.to_date("date_heure_debut"), "month").alias("start_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(row_hash).cast("decimal(38,0)").alias("fingerprint")))


def current_manifest(spark: SparkSession, root: str) -> DataFrame:
    manifest = read_or_empty(spark, f"{root}/_manifest", MANIFEST_SCHEMA)
    last = manifest.agg(F.max("run")).first()[0]
    return manifest.where(F.col("run") == F.lit(last)) if last else manifest


def incident_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of the current generation of every month."""
    manifest = current_manifest(spark, root).select("start_month", "gen")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    data = read_or_empty(spark, f"{root}/months", f"{cols}, start_month date, gen string")
    return data.join(F.broadcast(manifest), ["start_month", "gen"]).select(*schema.fieldNames())


def refresh_incidents(spark: SparkSession, extract: DataFrame, root: str) -> DataFrame:
    """Rewrite only the start months whose rows changed since the last run."""
    run = run_id()
    old = current_manifest(spark, root).select(
        "start_month", F.col("gen").alias("_old_gen"), F.col("fingerprint").alias("_old_fp"),
        F.col("rows").alias("_old_rows"))
    new = _fingerprints(extract)
    compared = new.join(old, new["start_month"].eqNullSafe(old["start_month"]), "left") \
        .select(new["*"], "_old_gen", (F.col("_old_gen").isNull() | (F.col("_old_fp") != F.col("fingerprint"))
                                       | (F.col("_old_rows") != F.col("rows"))).alias("_changed"))
    # Compared once: what is written and what is recorded agree even if the source moves on.
    shared_dir(spark)
    compared = compared.checkpoint()
    changed = compared.where("_changed").select("start_month")
    months = extract.withColumn("start_month", F.trunc(F.to_date("date_heure_debut"), "month"))
    (months.join(F.broadcast(changed), months["start_month"].eqNullSafe(changed["start_month"]),
                 "left_semi")
     .withColumn("gen", F.lit(run)).hint("rebalance", "start_month")
     .write.mode("append").partitionBy("start_month", "gen").parquet(f"{root}/months"))
    manifest = compared.select(
        "start_month",
        F.when(F.col("_changed"), F.lit(run)).otherwise(F.col("_old_gen")).alias("gen"),
        "rows", "fingerprint", F.lit(run).alias("run"))
    # One row that names no month, so that a run over an emptied source counts too.
    seen = spark.createDataFrame([(None, None, 0, None, run)], MANIFEST_SCHEMA)
    manifest.unionByName(seen).coalesce(1).write.parquet(f"{root}/_manifest/run={run}")
    return incident_table(spark, root, extract.schema)
