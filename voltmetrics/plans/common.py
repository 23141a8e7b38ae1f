"""Shared inputs of the query plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from voltmetrics.functions.calendar import since_year
from voltmetrics.functions.text import WHITESPACE, lowercase_headers
from voltmetrics.operators import energy, events
from voltmetrics.sources import extracts
from voltmetrics.sources.tables import Sources

# Run date of the extracts the plans are run on by default: the sources were
# taken on 2025-09-12, so September 2025 is the open month.
RUN_DATE = dt.date(2025, 9, 12)


def sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def live_extract(src: Sources) -> DataFrame:
    return extracts.live_readings_extract(src.feeder_readings)


def history(src: Sources) -> DataFrame:
    return energy.history_clean(src.energy_history)


def energy_rows(src: Sources) -> DataFrame:
    return energy.energy_rows(live_extract(src), history(src))


def monthly(src: Sources) -> DataFrame:
    return energy.monthly_energy(energy_rows(src))


def incident_extract(src: Sources) -> DataFrame:
    return extracts.incident_extract(src.incidents, src.signal_codes, src.cause_codes,
                                     src.origin_codes)


def manoeuvre_extract(src: Sources) -> DataFrame:
    return extracts.manoeuvre_extract(src.manoeuvres)


def outage_events(src: Sources, ranked: bool = True) -> DataFrame:
    inc, man = incident_extract(src), manoeuvre_extract(src)
    return events.outage_events(events.incident_events(inc), events.manoeuvre_events(man),
                                anchor_dates=events.first_event_dates(inc, man), ranked=ranked)


def energy_anchor_rows(src: Sources) -> DataFrame:
    """``date_mois`` of every energy row, without the history deduplication."""
    hist = lowercase_headers(src.energy_history)
    h = hist.where(since_year("date_mois", extracts.FIRST_EVENT_YEAR, kind="date"))
    return h.select("date_mois").unionByName(live_extract(src).select("date_mois"))


# DuckDB statements that state the same results over the raw tables, used as
# an independent check of the Spark plans.  Shared fragments are CTE bodies.

def sql_strip(expr: str) -> str:
    return f"trim({expr}, '{WHITESPACE}')"


def sql_rstrip(expr: str) -> str:
    return f"rtrim({expr}, '{WHITESPACE}')"


def sql_nan_null(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def sql_month(expr: str) -> str:
    return f"CAST(date_trunc('month', {expr}) AS DATE)"


def sql_seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def sql_whole_minutes(start: str, end: str) -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 60000000.0) AS BIGINT)"


LIVE_READINGS_SQL = f"""
SELECT {sql_month('date_releve')} AS date_mois, {sql_nan_null('energie_livree')} AS energie,
       libelle_depart AS depart, libelle_ouvrage AS poste_source,
       CAST(year(date_releve) AS INTEGER) AS annee
FROM feeder_readings WHERE date_releve >= TIMESTAMP '2025-01-01 00:00:00'
"""

HISTORY_CLEAN_SQL = """
SELECT date_mois, energie, depart, poste_source, observation, CAST(year(date_mois) AS INTEGER) AS annee
FROM (SELECT DISTINCT DATE_MOIS AS date_mois, ENERGIE AS energie, DEPART AS depart,
             POSTE_SOURCE AS poste_source, OBSERVATION AS observation FROM energy_history) h
WHERE date_mois >= DATE '2020-01-01'
"""

ENERGY_ROWS_SQL = f"""
SELECT date_mois, {sql_nan_null('energie')} AS energie, depart, poste_source, annee
FROM ({HISTORY_CLEAN_SQL}) h
UNION ALL
SELECT date_mois, energie, depart, poste_source, annee FROM ({LIVE_READINGS_SQL}) l
"""

MONTHLY_SQL = f"""
SELECT m, CAST(year(m) AS INTEGER) AS annee, CAST(month(m) AS INTEGER) AS mois,
       coalesce(sum(energie), 0.0) AS energie,
       CAST(CASE WHEN count(energie) > 0 THEN day(last_day(m)) * 24 ELSE 0 END AS INTEGER)
         AS nombre_heures
FROM (SELECT {sql_month('date_mois')} AS m, energie FROM ({ENERGY_ROWS_SQL}) e) x
GROUP BY m
"""


def sql_power(as_of: dt.date, horizon: int, grace_day: int = 5) -> str:
    """Trimmed monthly series with YTD, powers and ``horizon`` forecast months (keeps ``m``, ``is_fc``)."""
    cur = as_of.replace(day=1)
    cutoff = cur if as_of.day >= grace_day else (cur - dt.timedelta(days=1)).replace(day=1)
    return f"""
WITH monthly AS ({MONTHLY_SQL}),
trimmed AS (SELECT * FROM monthly
            WHERE m < DATE '{cutoff}' OR (SELECT max(m) FROM monthly) > DATE '{cur}'),
last AS (SELECT * FROM trimmed ORDER BY m DESC LIMIT 1),
fc AS (SELECT CAST(m + to_months(CAST(s AS INTEGER)) AS DATE) AS m, energie,
              energie / nullif(nombre_heures, 0) / 1000.0 AS pm_last
       FROM last, range(1, {horizon} + 1) t(s)),
base AS (SELECT m, energie, nombre_heures, CAST(NULL AS DOUBLE) AS pm_last, false AS is_fc FROM trimmed
         UNION ALL
         SELECT m, energie, CAST(day(last_day(m)) * 24 AS INTEGER), pm_last, true FROM fc),
ytd AS (SELECT *,
          sum(energie) OVER (PARTITION BY year(m) ORDER BY m
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ec,
          sum(nombre_heures) OVER (PARTITION BY year(m) ORDER BY m
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nc
        FROM base)
SELECT m, is_fc, CAST(year(m) AS INTEGER) AS annee, CAST(month(m) AS INTEGER) AS mois, energie,
       nombre_heures, ec AS energie_Cumul, CAST(nc AS INTEGER) AS NBH_Cumul,
       energie / 744.0 / 1000.0 AS PmoyJ, energie / 4.0 / 168.0 / 1000.0 AS PmoyH,
       CASE WHEN is_fc THEN pm_last ELSE energie / nullif(nombre_heures, 0) / 1000.0 END AS PmoyM,
       ec / nullif(nc, 0) / 1000.0 AS PmoyA
FROM ytd"""


INCIDENT_EXTRACT_SQL = f"""
SELECT i.nom_abrege_d AS dr, i.poste_nom_site AS poste_source, i.date_heure_debut, i.date_heure_fin,
       i.nom_expl AS ouvrage, i.imputation, i.puissance_coupee,
       {sql_whole_minutes('i.date_heure_debut', 'i.date_heure_fin')} AS duree_incident,
       i.energie_non_dist / 1000.0 AS end_mwh, s.description AS signalisation, i.lieu_defaut_hta,
       i.reen_mode, {sql_rstrip('i.resp_incident')} AS respo, o.description AS origine,
       c.description AS cause
FROM incidents i
JOIN signal_codes s ON s.code_signal = i.signalisation
JOIN cause_codes c ON c.code_cause = i.cause
JOIN origin_codes o ON o.code_origine_bcc = i.code_origine_bcc
WHERE i.date_heure_debut >= TIMESTAMP '2020-01-01 00:00:00'
"""

MANOEUVRE_EXTRACT_SQL = """
SELECT date_heure_debut, date_heure_fin, nom_abrege_d, poste_nom_site, nom_expl, lieu_defaut_hta,
       puissance_coupee, duree_manoeuvres_travaux_mn, energie_non_dist, nature, imputation, resp_end,
       niveau_tension
FROM manoeuvres WHERE date_heure_debut >= TIMESTAMP '2020-01-01 00:00:00'
"""


def _sql_costed(source: str, keep: str) -> str:
    secs = sql_seconds("date_heure_debut", "date_heure_fin")
    return f"""
SELECT *, puissance_coupee * hr AS end_kwh,
       CASE WHEN mn <= 3 THEN 0.0 ELSE puissance_coupee * hr END AS end_kwh_2
FROM (SELECT *, coalesce({secs} / 60.0, 0.0) AS mn, coalesce({secs} / 3600.0, 0.0) AS hr
      FROM (SELECT DISTINCT * FROM ({source}) s) d WHERE {keep}) c"""


SQL_TIME_OF_DAY = ("make_timestamp(1900, 1, 1, hour(date_heure_debut), minute(date_heure_debut), "
                   "CAST(second(date_heure_debut) AS DOUBLE))")

INCIDENT_EVENTS_SQL = f"""
SELECT date_heure_debut, CAST(duree_incident AS DOUBLE) AS duree, {sql_strip('imputation')} AS imputation,
       poste_source AS poste, ouvrage, end_kwh AS end_mwh, end_kwh_2 AS end_mwh_2, respo,
       puissance_coupee, cause AS cause_incident, signalisation,
       CAST(date_heure_debut AS DATE) AS date, {SQL_TIME_OF_DAY} AS heure, 'incident' AS typologie
FROM ({_sql_costed(INCIDENT_EXTRACT_SQL, 'imputation IS NOT NULL')}) x
"""

MANOEUVRE_EVENTS_SQL = f"""
SELECT date_heure_debut, mn AS duree, {sql_strip('imputation')} AS imputation, end_kwh AS end_mwh,
       end_kwh_2 AS end_mwh_2, puissance_coupee, nature AS nature_manoeuvre, nom_expl AS ouvrage,
       poste_nom_site AS poste, CAST(date_heure_debut AS DATE) AS date, {SQL_TIME_OF_DAY} AS heure,
       'Manoeuvre' AS typologie
FROM ({_sql_costed(MANOEUVRE_EXTRACT_SQL, 'imputation IS NOT NULL AND resp_end IS NOT NULL')}) x
"""

SQL_ISO_WEEK = "lpad(CAST(week(date) AS VARCHAR), 2, '0')"

OUTAGE_EVENTS_SQL = f"""
WITH u AS (
  SELECT date_heure_debut, duree, imputation, poste, ouvrage, end_mwh, end_mwh_2, respo,
         puissance_coupee, cause_incident, signalisation, date, heure, typologie,
         CAST(NULL AS VARCHAR) AS nature_manoeuvre FROM ({INCIDENT_EVENTS_SQL}) i
  UNION ALL
  SELECT date_heure_debut, duree, imputation, poste, ouvrage, end_mwh, end_mwh_2, NULL, puissance_coupee,
         NULL, NULL, date, heure, typologie, {sql_strip('nature_manoeuvre')} FROM ({MANOEUVRE_EVENTS_SQL}) m),
f AS (SELECT *, CAST(date_trunc('week', date) AS DATE) AS debut_semaine FROM u
      WHERE date >= DATE '2020-01-01'),
a AS (SELECT min(debut_semaine) AS anchor FROM f)
SELECT date_heure_debut, duree, imputation, poste, ouvrage, end_mwh, end_mwh_2, respo, puissance_coupee,
       cause_incident, signalisation, date, heure, typologie, nature_manoeuvre,
       CAST(year(date) AS INTEGER) AS annee, debut_semaine, {sql_month('date')} AS debut_mois,
       strftime(date, '%Y%m') AS annee_mois, strftime(date, '%Y-%m') AS mois,
       strftime(date, '%b') AS mois_mmm, CAST(month(date) AS INTEGER) AS num_mois,
       strftime(date, '%b-%y') AS mois_mmm_aa, {SQL_ISO_WEEK} AS numsem_iso,
       CAST(year(date) AS INTEGER) AS annee_iso,
       CAST(floor(datediff('day', anchor, debut_semaine) / 7) + 1 AS INTEGER) AS rg_semaine,
       'Sem ' || {SQL_ISO_WEEK} AS semaine, CAST(date_trunc('year', date) AS DATE) AS yearstart,
       CAST(isodow(date_trunc('year', date)) AS INTEGER) AS yearstartday,
       CAST(year(date) AS VARCHAR) || ' - S ' || {SQL_ISO_WEEK} AS semaine_full
FROM f, a
"""

STRUCTURES_CLEAN_SQL = f"""
SELECT DISTINCT {sql_strip('IMPUTATION')} AS imputation, {sql_strip('GROUPEMENT')} AS groupement,
       {sql_strip('SEGMENT')} AS segment, LIBELLE AS libelle
FROM org_structures
"""

OBJECTIVES_SQL = """
SELECT debut_mois, objectif_tmc,
       CASE WHEN objectif_tmc IS NOT NULL THEN
         sum(objectif_tmc) OVER (PARTITION BY year(debut_mois) ORDER BY ligne ROWS UNBOUNDED PRECEDING)
       END AS cumul_obj_tmc
FROM tmc_objectives
"""
