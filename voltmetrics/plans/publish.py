"""The whole run and its table-level pieces: publish, read back, quarantine, ranged reads."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmetrics.operators import energy, events, indicators, reports
from voltmetrics.plans import common
from voltmetrics.sinks import jdbc
from voltmetrics.sinks.publish import preview_table, publish_table

log = logging.getLogger(__name__)

FACT_TABLE = "data"
MANOEUVRE_TABLE = "db_man_htb_hta_2"
INCIDENT_TABLE = "db_inci_htb"
READINGS_TABLE = "db_tcel_hta"
PUBLISHED_TABLES = [FACT_TABLE, MANOEUVRE_TABLE, INCIDENT_TABLE, READINGS_TABLE]
REJECTS_TABLE = "event_rejects"


def _name(database: str | None, table: str) -> str:
    return f"{database}.{table}" if database else table


def replace_table(df: DataFrame, table: str, database: str | None = None) -> DataFrame:
    """Replace the published ``table`` with ``df`` in full and read it back."""
    name = _name(database, table)
    publish_table(df, name)
    return df.sparkSession.table(name)


def lakehouse_table_publish(spark: SparkSession, source_dir: str,
                            database: str | None = None) -> DataFrame:
    """Publish the incident extract as ``db_inci_htb`` (create or replace) and read it back."""
    return replace_table(common.incident_extract(common.sources(spark, source_dir)), INCIDENT_TABLE, database)


def published_table_preview(spark: SparkSession, source_dir: str,
                            database: str | None = None) -> DataFrame:
    """Five rows of a freshly published ``db_inci_htb``; an unreadable table gives no rows."""
    extract = common.incident_extract(common.sources(spark, source_dir))
    name = _name(database, INCIDENT_TABLE)
    publish_table(extract, name)
    return preview_table(spark, name, extract.schema, 5)


def event_rejects(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write the rejected raw event rows to the quarantine table and return its content."""
    src = common.sources(spark, source_dir)
    rejects = reports.event_rejects(src.incidents, src.manoeuvres, src.signal_codes,
                                    src.cause_codes, src.origin_codes)
    return replace_table(rejects, REJECTS_TABLE, database)


def publish_all(spark: SparkSession, source_dir: str, as_of: dt.date = common.RUN_DATE,
                database: str | None = None, tables: list[str] | None = None,
                jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """The whole run: extract, compute, and replace the four published tables.

    ``source_dir`` is a folder of Parquet sources or ``catalog:<database>``;
    ``database`` is where tables are published; with ``jdbc_url`` each table is
    also replaced in that relational database, in batches.  The three raw
    extracts are published first and the fact table is computed from the
    published extracts, so the live sources are read once and the fact matches
    the raw tables exactly.  Each table is replaced whole or not at all.
    Returns one row per published table with its row count after the run.
    """
    src = common.sources(spark, source_dir)
    wanted = tables or PUBLISHED_TABLES
    names = {t: _name(database, t) for t in PUBLISHED_TABLES}

    def replace(table: str, df: DataFrame) -> None:
        publish_table(df, names[table])
        if jdbc_url:
            jdbc.replace_jdbc_table(spark.table(names[table]), jdbc_url, table, jdbc_properties)
        log.info("published %s; preview: %s", names[table],
                 preview_table(spark, names[table], df.schema, 5).collect())

    extracts = {MANOEUVRE_TABLE: common.manoeuvre_extract(src),
                INCIDENT_TABLE: common.incident_extract(src),
                READINGS_TABLE: common.live_extract(src)}
    for table in (MANOEUVRE_TABLE, INCIDENT_TABLE, READINGS_TABLE):
        if table in wanted:
            replace(table, extracts[table])
    if FACT_TABLE in wanted:
        def published(table: str) -> DataFrame:
            return spark.table(names[table]) if table in wanted else extracts[table]
        inc, man = published(INCIDENT_TABLE), published(MANOEUVRE_TABLE)
        ev = events.outage_events(events.incident_events(inc), events.manoeuvre_events(man),
                                  anchor_dates=events.first_event_dates(inc, man))
        monthly = energy.monthly_energy(energy.energy_rows(published(READINGS_TABLE),
                                                           common.history(src)))
        fact = indicators.outage_fact(ev, indicators.objectives(src.tmc_objectives),
                                      energy.monthly_power(monthly, as_of),
                                      indicators.structures_clean(src.org_structures))
        replace(FACT_TABLE, fact)
    counts = [spark.table(names[t]).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in wanted]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def partitioned_source_read(spark: SparkSession, source_dir: str, parts: int = 8,
                            lower: dt.datetime = dt.datetime(2024, 10, 1),
                            upper: dt.datetime = dt.datetime(2025, 9, 13)) -> DataFrame:
    """The readings relation read in ``parts`` parallel ranges of ``date_releve``.

    Rows outside ``[lower, upper)`` and rows without a date land in the first or
    last range, so the union equals the relation.  Against a database use
    :func:`voltmetrics.sinks.jdbc.read_time_ranges` with the same split.
    """
    readings = common.sources(spark, source_dir).feeder_readings
    return jdbc.read_ranges_of(readings, "date_releve", lower, upper, parts)
