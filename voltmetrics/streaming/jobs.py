"""Continuous versions of the monthly energy, daily incident, dedup and late-reading jobs.

A feed is a folder that receives Parquet files in arrival order.  Every job
keeps its progress in a checkpoint under the shared folder, so a stop and a
restart neither lose nor repeat input: the file source records which files were
read, state is versioned per micro-batch, and the sinks are idempotent per
batch.

* Aggregations keep one state row per calendar month or day.  That state is
  bounded by the calendar, not by the data, so no watermark is needed and no
  late reading is ever dropped.  Each batch appends the groups it changed, with
  their new running totals and the batch id, to a changelog table; the current
  result is the latest row per group.  Nothing is ever overwritten, and a
  replayed batch appends the same values under the same batch id, which the
  read resolves to the same result.
* Deduplication keeps every distinct row seen in a state store on disk, and
  appends first sightings to a file sink, whose commit log gives exactly-once
  output.
* Late-reading alerts are a stateless filter appended to a file sink.
* Long-outage alerts wait until the feed's clock reaches them.  The incidents
  still waiting after a batch are written with the clock in one small file,
  which commits the batch: a replayed batch that has its file is left alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmetrics import schemas
from voltmetrics.functions import calendar as cal
from voltmetrics.functions import durations as du
from voltmetrics.operators.reports import entry_deadline
from voltmetrics.session import shared_dir
from voltmetrics.sinks.incremental import read_or_empty
from voltmetrics.sinks.publish import run_id
from voltmetrics.sources.extracts import nan_to_null

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_feed(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None,
              glob: str | None = None) -> DataFrame:
    """Stream the Parquet files of feed ``name``: one file, or all in a folder, whatever their names."""
    reader = spark.readStream.schema(schemas.SOURCES[name]).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB instead of executor memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable checkpoint and output folder of ``job`` over ``source``."""
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/streams/{job}/{key}"


def _append_changes(out: str):
    """Append each batch's changed groups, at most one per calendar month or day, as one file.

    They are shuffled into it, so that every partition of the state is still updated by a task of its own.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).repartition(1).write.mode("append").parquet(out)
    return write


def latest_per_key(changes: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Current value of every group: its row from the latest batch."""
    latest = F.max_by(F.struct(*values), F.col("_batch"))
    return (changes.groupBy(key).agg(latest.alias("_v"))
            .select(key, *[F.col(f"_v.{v}").alias(v) for v in values]))


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source allows, then stop."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def monthly_energy_updates(readings: DataFrame, first_year: int = 2025) -> DataFrame:
    """Running monthly energy and reading counts of a reading stream."""
    r = readings.where(cal.since_year("date_releve", first_year))
    return (r.groupBy(cal.month_start("date_releve").alias("month"))
            .agg(F.sum(nan_to_null("energie_livree")).alias("_e"), F.count(F.lit(1)).alias("readings"))
            .select(F.coalesce(F.col("_e"), F.lit(0.0)).alias("energie"), "readings", "month"))


def incident_end_daily_updates(incidents: DataFrame) -> DataFrame:
    """Running daily incident counts and unserved energy of an incident stream."""
    hours = du.elapsed_seconds("date_heure_debut", "date_heure_fin") / F.lit(3600.0)
    counted = (F.col("puissance_coupee").isNotNull() & F.col("date_heure_fin").isNotNull()
               & (hours * F.lit(60.0) > F.lit(du.SHORT_OUTAGE_MINUTES)))
    i = incidents.where(F.col("date_heure_debut").isNotNull())
    return (i.groupBy(F.to_date("date_heure_debut").alias("day"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.sum(F.when(counted, F.col("puissance_coupee") * hours).otherwise(F.lit(0.0)))
                 .alias("end_kwh_2"))
            .select("incidents", "end_kwh_2", "day"))


def late_readings(readings: DataFrame, grace_day: int = 5) -> DataFrame:
    """Readings entered on or after day ``grace_day`` of the month after their reading month."""
    late = F.col("date_saisie") >= entry_deadline(cal.month_start("date_releve"), grace_day)
    return (readings.where(F.col("date_releve").isNotNull() & late)
            .select("libelle_depart", "date_releve", "date_saisie", "energie_livree",
                    F.timestamp_diff("DAY", F.col("date_releve"), F.col("date_saisie"))
                    .cast("int").alias("days_late")))


def run_monthly_energy(spark: SparkSession, folder: str, out_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    updates = monthly_energy_updates(read_feed(spark, folder, "feeder_readings", files_per_batch))
    out = f"{out_dir}/table"
    run_until_caught_up(updates.writeStream.outputMode("update").foreachBatch(_append_changes(out)),
                        f"{out_dir}/checkpoint")
    changes = spark.read.schema("energie double, readings bigint, month date, _batch bigint").parquet(out)
    return latest_per_key(changes, "month", ["energie", "readings"])


def run_incident_end_daily(spark: SparkSession, folder: str, out_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    updates = incident_end_daily_updates(read_feed(spark, folder, "incidents", files_per_batch))
    out = f"{out_dir}/table"
    run_until_caught_up(updates.writeStream.outputMode("update").foreachBatch(_append_changes(out)),
                        f"{out_dir}/checkpoint")
    changes = spark.read.schema("incidents bigint, end_kwh_2 double, day date, _batch bigint").parquet(out)
    return latest_per_key(changes, "day", ["incidents", "end_kwh_2"])


def run_event_dedup(spark: SparkSession, folder: str, out_dir: str,
                    files_per_batch: int | None = None) -> DataFrame:
    feed = read_feed(spark, folder, "incidents", files_per_batch)
    out = f"{out_dir}/table"
    with state_on_disk(spark):
        run_until_caught_up(feed.dropDuplicates().writeStream.outputMode("append").format("parquet")
                            .option("path", out), f"{out_dir}/checkpoint")
    return spark.read.schema(schemas.INCIDENTS).parquet(out)


def run_late_reading_alerts(spark: SparkSession, folder: str, out_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    alerts = late_readings(read_feed(spark, folder, "feeder_readings", files_per_batch))
    out = f"{out_dir}/table"
    run_until_caught_up(alerts.writeStream.outputMode("append").format("parquet").option("path", out),
                        f"{out_dir}/checkpoint")
    return spark.read.schema(
        "libelle_depart string, date_releve timestamp_ntz, date_saisie timestamp_ntz, "
        "energie_livree double, days_late int").parquet(out)


ALERT_AFTER = "INTERVAL 6 HOURS"
ALERT_COLUMNS = ["nom_expl", "date_heure_debut", "date_heure_fin", "puissance_coupee", "alert_at"]
ALERTS = ("nom_expl string, date_heure_debut timestamp_ntz, date_heure_fin timestamp_ntz, puissance_coupee double, "
          "alert_at timestamp_ntz")
WAITING = ("attempt string, clock timestamp_ntz, waiting array<struct<nom_expl: string, date_heure_debut: timestamp_ntz, "
           "date_heure_fin: timestamp_ntz, puissance_coupee: double, alert_at: timestamp_ntz>>")


def raise_due_alerts(incidents: DataFrame, batch_id: int, out: str) -> None:
    """Add the alerts that fall due with this batch of new incidents, each seen once, to the table at ``out``.

    The clock is the latest start that has arrived.  An incident is due once the
    clock reaches its start plus six hours, if it has no end or a later one;
    those not yet due wait.  They began within six hours of the clock, so they
    are few, whatever the feed's size.
    """
    spark = incidents.sparkSession
    if not read_or_empty(spark, f"{out}/waiting/batch={batch_id}", WAITING).isEmpty():
        return
    before = read_or_empty(spark, f"{out}/waiting/batch={batch_id - 1}", WAITING)
    incidents.persist()
    alert_at = F.col("date_heure_debut") + F.expr(ALERT_AFTER)
    long = incidents.withColumn("alert_at", alert_at).select(ALERT_COLUMNS).where(
        F.col("alert_at").isNotNull() & (F.col("date_heure_fin").isNull() | (F.col("date_heure_fin") > F.col("alert_at"))))
    raised = long.unionByName(before.select(F.inline("waiting")))
    starts = incidents.select(F.col("date_heure_debut").alias("clock")).unionByName(before.select("clock"))
    latest, attempt = starts.agg(F.max("clock")).first()[0], run_id()
    clock = F.lit(None).cast("timestamp_ntz") if latest is None else cal.ntz_literal(latest)
    raised.where(F.col("alert_at") <= clock).write.parquet(f"{out}/alerts/attempt={attempt}")
    rest = raised.where(F.col("alert_at") > clock).agg(F.collect_list(F.struct("*")).alias("waiting"))
    rest.select(F.lit(attempt).alias("attempt"), clock.alias("clock"), "waiting").coalesce(1) \
        .write.mode("append").parquet(f"{out}/waiting/batch={batch_id}")
    incidents.unpersist()


def run_long_outage_alerts(spark: SparkSession, folder: str, out_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """One alert for each distinct incident that has gone on for six hours, whatever the batches and their order."""
    feed = read_feed(spark, folder, "incidents", files_per_batch)
    out = f"{out_dir}/table"
    with state_on_disk(spark):
        run_until_caught_up(feed.dropDuplicates().writeStream.outputMode("append").foreachBatch(
            lambda batch, number: raise_due_alerts(batch, number, out)), f"{out_dir}/checkpoint")
    committed = read_or_empty(spark, f"{out}/waiting", f"{WAITING}, batch bigint").select("attempt")
    return read_or_empty(spark, f"{out}/alerts", f"{ALERTS}, attempt string").join(committed, "attempt", "left_semi") \
        .drop("attempt")
