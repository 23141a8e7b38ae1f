"""Streaming queries run over the source folder as their feed, until caught up.

Each call is a restart of the same job: its checkpoint lives under the shared
folder keyed by the source, so a second call processes only files that
arrived since and returns the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltmetrics.streaming import jobs


def _feed(source_dir: str, name: str) -> str:
    """A pattern for the table's path: a stream takes a single file only from a pattern, a folder from either."""
    return f"{source_dir.rstrip('/')}/{name}.{{parquet}}"


def stream_monthly_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly live energy and reading counts, maintained from the reading feed."""
    return jobs.run_monthly_energy(
        spark, _feed(source_dir, "feeder_readings"), jobs.job_dir(spark, "monthly_energy", source_dir))


def stream_incident_end_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily incident counts and unserved energy, maintained from the incident feed."""
    return jobs.run_incident_end_daily(
        spark, _feed(source_dir, "incidents"), jobs.job_dir(spark, "incident_end_daily", source_dir))


def stream_event_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents passed on once each, across batches and restarts."""
    return jobs.run_event_dedup(
        spark, _feed(source_dir, "incidents"), jobs.job_dir(spark, "event_dedup", source_dir))


def stream_late_reading_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings flagged as they arrive after their month counted as closed."""
    return jobs.run_late_reading_alerts(
        spark, _feed(source_dir, "feeder_readings"), jobs.job_dir(spark, "late_reading_alerts", source_dir))


def stream_long_outage_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert for each incident that has gone on for six hours, raised while incidents arrive."""
    return jobs.run_long_outage_alerts(
        spark, _feed(source_dir, "incidents"), jobs.job_dir(spark, "long_outage_alerts", source_dir))


# A DuckDB statement of the same result over the whole table.
LONG_OUTAGE_ALERTS_SQL = """
WITH i AS (SELECT DISTINCT * FROM incidents WHERE date_heure_debut IS NOT NULL)
SELECT nom_expl, date_heure_debut, date_heure_fin, puissance_coupee, date_heure_debut + INTERVAL 6 HOUR AS alert_at
FROM i WHERE date_heure_debut + INTERVAL 6 HOUR <= (SELECT max(date_heure_debut) FROM i)
  AND (date_heure_fin IS NULL OR date_heure_fin > date_heure_debut + INTERVAL 6 HOUR)
"""
