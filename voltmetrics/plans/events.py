"""Event queries: extracts, durations, unserved energy, segments and outage time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmetrics.functions import durations as du
from voltmetrics.operators import energy, events, indicators
from voltmetrics.plans import common, publish
from voltmetrics.sources import extracts, workbooks


def dedup_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct incident rows over all fourteen columns."""
    return common.sources(spark, source_dir).incidents.distinct()


def decode_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every incident with its three code descriptions; unknown codes drop out."""
    src = common.sources(spark, source_dir)
    return extracts.decode_codes(src.incidents, src.signal_codes, src.cause_codes,
                                 src.origin_codes)


def incident_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded incidents from 2020 on published as ``db_inci_htb``."""
    return publish.replace_table(common.incident_extract(common.sources(spark, source_dir)), publish.INCIDENT_TABLE)


def manoeuvre_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manoeuvres from 2020 on published as ``db_man_htb_hta_2``."""
    return publish.replace_table(common.manoeuvre_extract(common.sources(spark, source_dir)),
                                 publish.MANOEUVRE_TABLE)


def event_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole minutes, exact minutes and hours of every incident."""
    inc = common.sources(spark, source_dir).incidents
    return inc.select(
        "date_heure_debut", "date_heure_fin",
        du.whole_minutes("date_heure_debut", "date_heure_fin").alias("minutes_whole"),
        du.elapsed_minutes("date_heure_debut", "date_heure_fin").alias("minutes"),
        du.elapsed_hours("date_heure_debut", "date_heure_fin").alias("hours"))


def unserved_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unserved energy of every manoeuvre, recomputed as load times duration."""
    man = common.sources(spark, source_dir).manoeuvres
    hours = du.elapsed_hours("date_heure_debut", "date_heure_fin")
    end = du.unserved_energy("puissance_coupee", "hours")
    return (man.select("date_heure_debut", "date_heure_fin", "puissance_coupee",
                       hours.alias("hours"), F.col("energie_non_dist").alias("source_kwh"))
            .withColumn("end_kwh", end)
            .withColumn("end_kwh_2", du.short_outage_exclusion(F.col("hours") * F.lit(60.0),
                                                               "end_kwh"))
            .select("date_heure_debut", "date_heure_fin", "puissance_coupee", "hours",
                    "end_kwh", "end_kwh_2", "source_kwh"))


def incident_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned incidents with recomputed unserved energy."""
    return events.incident_events(common.incident_extract(common.sources(spark, source_dir)))


def manoeuvre_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned manoeuvres with recomputed unserved energy."""
    return events.manoeuvre_events(common.manoeuvre_extract(common.sources(spark, source_dir)))


def outage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both event kinds from 2020 on with calendar columns."""
    return common.outage_events(common.sources(spark, source_dir))


def objectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly and year-to-date TMC objectives."""
    return indicators.objectives(common.sources(spark, source_dir).tmc_objectives)


def structures_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charge-unit structures, stripped and deduplicated."""
    return indicators.structures_clean(common.sources(spark, source_dir).org_structures)


def workbook_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows of all energy, objective and structure workbooks, with file name and sheet row."""
    return workbooks.workbook_table(common.sources(spark, source_dir).workbooks)


def events_with_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events with the group and segment of their charge unit."""
    src = common.sources(spark, source_dir)
    ev = common.outage_events(src, ranked=False)
    st = indicators.structures_clean(src.org_structures)
    return indicators.join_structures(ev, st).select(
        "date_heure_debut", "typologie", "imputation", "end_mwh_2", "groupement", "segment",
        "libelle")


def power_series(src, as_of: dt.date) -> DataFrame:
    return energy.monthly_power(common.monthly(src), as_of)


def event_outage_minutes(spark: SparkSession, source_dir: str,
                         as_of: dt.date = common.RUN_DATE) -> DataFrame:
    """Equivalent outage minutes of each incident, on the weekly-basis average power."""
    src = common.sources(spark, source_dir)
    ev = events.incident_events(common.incident_extract(src))
    p = power_series(src, as_of).select(F.col("annee").alias("_y"), F.col("mois").alias("_m"),
                                        F.col("PmoyH").alias("pmoyh"))
    j = ev.join(F.broadcast(p), (F.year("date") == p["_y"]) & (F.month("date") == p["_m"]), "left")
    end_mwh = F.col("end_mwh_2") / F.lit(1000.0)
    return j.select("date_heure_debut", "ouvrage", "imputation", end_mwh.alias("end_mwh"), "pmoyh",
                    (F.try_divide(end_mwh, F.col("pmoyh")) * F.lit(60.0)).alias("tmc_minutes"))


def outage_fact(spark: SparkSession, source_dir: str,
                as_of: dt.date = common.RUN_DATE) -> DataFrame:
    """The published fact table ``data``: every retained event with objectives, power,
    outage time and segment, under its published column names."""
    src = common.sources(spark, source_dir)
    return indicators.outage_fact(common.outage_events(src),
                                  indicators.objectives(src.tmc_objectives),
                                  power_series(src, as_of),
                                  indicators.structures_clean(src.org_structures))


# DuckDB statements of the same results over the raw tables.

DEDUP_EVENTS_SQL = "SELECT DISTINCT * FROM incidents"

DECODE_CODES_SQL = """
SELECT i.*, s.description AS signal_description, c.description AS cause_description,
       o.description AS origin_description
FROM incidents i
JOIN signal_codes s ON s.code_signal = i.signalisation
JOIN cause_codes c ON c.code_cause = i.cause
JOIN origin_codes o ON o.code_origine_bcc = i.code_origine_bcc
"""

INCIDENT_EXTRACT_SQL = common.INCIDENT_EXTRACT_SQL

MANOEUVRE_EXTRACT_SQL = common.MANOEUVRE_EXTRACT_SQL

EVENT_DURATIONS_SQL = f"""
SELECT date_heure_debut, date_heure_fin,
       {common.sql_whole_minutes('date_heure_debut', 'date_heure_fin')} AS minutes_whole,
       coalesce({common.sql_seconds('date_heure_debut', 'date_heure_fin')} / 60.0, 0.0) AS minutes,
       coalesce({common.sql_seconds('date_heure_debut', 'date_heure_fin')} / 3600.0, 0.0) AS hours
FROM incidents
"""

UNSERVED_ENERGY_SQL = f"""
SELECT date_heure_debut, date_heure_fin, puissance_coupee, hours, puissance_coupee * hours AS end_kwh,
       CASE WHEN hours * 60.0 <= 3 THEN 0.0 ELSE puissance_coupee * hours END AS end_kwh_2,
       energie_non_dist AS source_kwh
FROM (SELECT *, coalesce({common.sql_seconds('date_heure_debut', 'date_heure_fin')} / 3600.0, 0.0)
                  AS hours FROM manoeuvres) m
"""

INCIDENT_EVENTS_SQL = common.INCIDENT_EVENTS_SQL

MANOEUVRE_EVENTS_SQL = common.MANOEUVRE_EVENTS_SQL

OUTAGE_EVENTS_SQL = common.OUTAGE_EVENTS_SQL

OBJECTIVES_SQL = common.OBJECTIVES_SQL

STRUCTURES_CLEAN_SQL = common.STRUCTURES_CLEAN_SQL

EVENTS_WITH_SEGMENTS_SQL = f"""
SELECT e.date_heure_debut, e.typologie, e.imputation, e.end_mwh_2, s.groupement, s.segment, s.libelle
FROM ({common.OUTAGE_EVENTS_SQL}) e
JOIN ({common.STRUCTURES_CLEAN_SQL}) s ON s.imputation = e.imputation
WHERE s.segment IS NOT NULL
"""

EVENT_OUTAGE_MINUTES_SQL = f"""
WITH p AS ({common.sql_power(common.RUN_DATE, 2)})
SELECT e.date_heure_debut, e.ouvrage, e.imputation, e.end_mwh_2 / 1000.0 AS end_mwh, p.PmoyH AS pmoyh,
       (e.end_mwh_2 / 1000.0) / nullif(p.PmoyH, 0) * 60.0 AS tmc_minutes
FROM ({common.INCIDENT_EVENTS_SQL}) e
LEFT JOIN p ON p.annee = year(e.date) AND p.mois = month(e.date)
"""

OUTAGE_FACT_SQL = f"""
WITH p AS ({common.sql_power(common.RUN_DATE, 2)}),
o AS ({common.OBJECTIVES_SQL}),
s AS ({common.STRUCTURES_CLEAN_SQL}),
j AS (SELECT e.*, o.cumul_obj_tmc, round_even(o.cumul_obj_tmc, 0) AS obj_tmc, p.energie,
             p.energie_Cumul, p.PmoyJ, p.PmoyH, p.PmoyM, p.PmoyA
      FROM ({common.OUTAGE_EVENTS_SQL}) e
      JOIN o ON o.debut_mois = e.debut_mois
      LEFT JOIN p ON p.annee = e.annee AND p.mois = e.num_mois)
SELECT j.date_heure_debut, duree, j.imputation, poste, ouvrage, end_mwh / 1000.0, end_mwh_2 / 1000.0,
       respo, puissance_coupee, cause_incident, signalisation, date, heure, typologie,
       nature_manoeuvre, annee, debut_semaine, debut_mois, annee_mois, mois, mois_mmm, num_mois,
       mois_mmm_aa, numsem_iso, annee_iso, rg_semaine, semaine, yearstart, yearstartday, semaine_full,
       cumul_obj_tmc, obj_tmc, energie, energie_Cumul, PmoyJ, PmoyH, PmoyM, PmoyA,
       energie / 1000000.0, energie_Cumul / 1000000.0,
       (end_mwh_2 / 1000.0) / nullif(PmoyH, 0), (end_mwh_2 / 1000.0) / nullif(PmoyJ, 0),
       (end_mwh_2 / 1000.0) / nullif(PmoyH, 0) / 24.0, (end_mwh_2 / 1000.0) / nullif(PmoyH, 0) * 60.0,
       (end_mwh_2 / 1000.0) / nullif(PmoyJ, 0) * 60.0, s.groupement, s.segment, s.libelle
FROM j JOIN s ON s.imputation = j.imputation WHERE s.segment IS NOT NULL
"""
