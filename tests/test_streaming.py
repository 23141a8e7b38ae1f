"""Streaming jobs equal their batch aggregation, whatever the batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for, sf_dir
from voltmetrics.plans import events, streams
from voltmetrics.streaming import jobs


def _land(table: str, folder: str, first: int, last: int, pieces: int = 4) -> None:
    """Copy slices ``first..last`` of a table, in stored order, into a landing folder."""
    t = pq.read_table(os.path.join(sf_dir("sf0.01"), f"{table}.parquet"))
    step = -(-t.num_rows // pieces)
    for i in range(first, last):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"{table}-{i:03d}.parquet"))


def _run_twice(run, table):
    land, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    _land(table, land, 0, 2)
    run(land, out)
    _land(table, land, 2, 4)
    return run(land, out)


def test_monthly_energy_stream_equals_batch(spark):
    got = _run_twice(lambda land, out: jobs.run_monthly_energy(spark, land, out, files_per_batch=1),
                     "feeder_readings")
    sql = """SELECT CAST(date_trunc('month', date_releve) AS DATE), coalesce(sum(CASE WHEN isnan(energie_livree)
             THEN NULL ELSE energie_livree END), 0.0), count(*) FROM feeder_readings
             WHERE date_releve >= TIMESTAMP '2025-01-01' GROUP BY 1"""
    assert_same_rows(got, duck_for(sf_dir("sf0.01")), sql)


def test_incident_daily_stream_equals_batch(spark):
    got = _run_twice(lambda land, out: jobs.run_incident_end_daily(spark, land, out, files_per_batch=1),
                     "incidents")
    sql = """SELECT CAST(date_heure_debut AS DATE), count(*), coalesce(sum(CASE WHEN puissance_coupee IS NOT NULL
             AND date_heure_fin IS NOT NULL AND (epoch_us(date_heure_fin) - epoch_us(date_heure_debut)) / 6e7 > 3
             THEN puissance_coupee * (epoch_us(date_heure_fin) - epoch_us(date_heure_debut)) / 1e6 / 3600.0
             ELSE 0.0 END), 0.0) FROM incidents WHERE date_heure_debut IS NOT NULL GROUP BY 1"""
    assert_same_rows(got, duck_for(sf_dir("sf0.01")), sql)


def test_appending_changes_keeps_one_task_per_state_partition(spark, tmp_path):
    task = F.udf(lambda: TaskContext.get().taskAttemptId(), "bigint").asNondeterministic()
    changed = spark.range(40, numPartitions=5).withColumn("task", task())
    jobs._append_changes(str(tmp_path / "table"))(changed, 3)
    rows = spark.read.parquet(str(tmp_path / "table")).collect()
    assert sorted((r.id, r["_batch"]) for r in rows) == [(i, 3) for i in range(40)]
    assert len({r.task for r in rows}) == 5 and len(list(tmp_path.glob("table/part-*"))) == 1


def test_dedup_stream_emits_each_distinct_row_once(spark):
    got = _run_twice(lambda land, out: jobs.run_event_dedup(spark, land, out, files_per_batch=1),
                     "incidents")
    assert_same_rows(got, duck_for(sf_dir("sf0.01")), events.DEDUP_EVENTS_SQL)


def test_late_alerts_stream_equals_batch(spark):
    got = _run_twice(lambda land, out: jobs.run_late_reading_alerts(spark, land, out, files_per_batch=1),
                     "feeder_readings")
    sql = """SELECT libelle_depart, date_releve, date_saisie, energie_livree,
             CAST(trunc((epoch_us(date_saisie) - epoch_us(date_releve)) / 86400e6) AS INTEGER)
             FROM feeder_readings WHERE date_releve IS NOT NULL AND date_saisie >=
             CAST(date_trunc('month', date_releve) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP)"""
    assert_same_rows(got, duck_for(sf_dir("sf0.01")), sql)


def test_long_outages_raise_one_alert_each(spark):
    alerts = _run_twice(lambda land, out: jobs.run_long_outage_alerts(spark, land, out, files_per_batch=1), "incidents")
    assert_same_rows(alerts, duck_for(sf_dir("sf0.01")), streams.LONG_OUTAGE_ALERTS_SQL)


def test_alerts_survive_late_rows_and_replayed_batches(spark, tmp_path):
    def batch(*rows):
        day = "TIMESTAMP_NTZ '2025-01-01 00:00:00'"
        return spark.createDataFrame(rows, "nom_expl string, start int, lasts int").selectExpr(
            "nom_expl", f"{day} + make_dt_interval(0, start) AS date_heure_debut",
            f"{day} + make_dt_interval(0, start + lasts) AS date_heure_fin", "1D AS puissance_coupee")

    def raised():
        alerts = spark.read.parquet(f"{tmp_path}/alerts") if (tmp_path / "alerts").exists() else None
        return sorted(r.nom_expl for r in alerts.collect()) if alerts else []

    steps = [([("open", 0, None), ("short", 0, 6), ("long", 1, 7), ("undated", None, None)], []),
             ([("other", 6, 1)], ["open"]), ([("late", -9, None)], ["late", "open"]), ([("end", 7, None)], ["late", "long", "open"])]
    for number, (rows, expected) in enumerate(steps):
        for _ in range(2):  # the same batch again, as after a stop before its commit
            jobs.raise_due_alerts(batch(*rows), number, str(tmp_path))
            assert raised() == expected
