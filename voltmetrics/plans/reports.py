"""Reports: data quality, overlaps, rankings, backtests and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmetrics.functions.calendar import add_months, since_year
from voltmetrics.functions.text import strip_text
from voltmetrics.operators import approx, forecast_model, indicators, islands, reports
from voltmetrics.plans import common
from voltmetrics.sources.extracts import FIRST_EVENT_YEAR


def feeder_monthly_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy per feeder and month with its share of the month's total."""
    return reports.feeder_monthly_energy(common.energy_rows(common.sources(spark, source_dir)))


def energy_by_directorate_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live energy and counts per regional directorate and month."""
    return reports.energy_by_directorate_month(common.sources(spark, source_dir).feeder_readings)


def feeder_reliability_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cuts, minutes and unserved energy per feeder and year."""
    return reports.feeder_reliability_year(common.outage_events(common.sources(spark, source_dir), ranked=False))


def top_feeders_by_unserved_energy(spark: SparkSession, source_dir: str,
                                   year: int = 2025) -> DataFrame:
    """The twenty feeders with most unserved energy in ``year``."""
    return reports.top_feeders_by_unserved_energy(
        common.outage_events(common.sources(spark, source_dir), ranked=False), year, 20)


def unserved_energy_source_vs_computed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source unserved energy against load times duration, per kind and month."""
    src = common.sources(spark, source_dir)
    return reports.unserved_energy_source_vs_computed(src.incidents, src.manoeuvres)


def rolling_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carry-forward forecasts at one and two months against actual energy."""
    return reports.rolling_forecast_backtest(common.monthly(common.sources(spark, source_dir)))


def readings_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defect counts of raw feeder readings per reading month."""
    return reports.readings_quality_report(common.sources(spark, source_dir).feeder_readings)


def history_live_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months counted twice because history and live readings both cover them."""
    src = common.sources(spark, source_dir)
    return reports.history_live_overlap(common.history(src), common.live_extract(src))


def duplicate_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact and strip-equal repeats per event kind and month."""
    src = common.sources(spark, source_dir)
    return reports.duplicate_event_report(src.incidents, src.manoeuvres)


def unknown_code_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident code values with no code-table entry."""
    src = common.sources(spark, source_dir)
    return reports.unknown_code_report(src.incidents, src.signal_codes, src.cause_codes,
                                       src.origin_codes)


def unmatched_imputation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose charge unit has no segment."""
    src = common.sources(spark, source_dir)
    return reports.unmatched_imputation_report(common.outage_events(src, ranked=False),
                                               indicators.structures_clean(src.org_structures))


def feeder_reading_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months without any live reading between a feeder's first and last reading month."""
    return reports.feeder_reading_gaps(common.live_extract(common.sources(spark, source_dir)))


def late_readings_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings and energy entered after their month counted as closed."""
    return reports.late_readings_report(common.sources(spark, source_dir).feeder_readings)


def misdated_history_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """History rows dated on another day than the first of the month."""
    return reports.misdated_history_rows(common.history(common.sources(spark, source_dir)))


def event_rejects_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw incident and manoeuvre rows left out of the cleaned tables, with the reason."""
    src = common.sources(spark, source_dir)
    return reports.event_rejects(src.incidents, src.manoeuvres, src.signal_codes, src.cause_codes,
                                 src.origin_codes)


def approx_distinct_feeders_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct feeders reporting each month."""
    return approx.approx_distinct_feeders_month(common.live_extract(common.sources(spark, source_dir)))


def approx_outage_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate duration quantiles per event kind and year."""
    return approx.approx_duration_quantiles(common.outage_events(common.sources(spark, source_dir), ranked=False))


def approx_top_imputations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charge units holding the most raw event rows."""
    src = common.sources(spark, source_dir)
    units = src.incidents.select("imputation").unionByName(src.manoeuvres.select("imputation"))
    return approx.heavy_units(units)


def outage_intervals(src) -> DataFrame:
    """Closed intervals of raw incidents and manoeuvres from 2020 on, per stripped feeder."""
    def part(df: DataFrame, label: str) -> DataFrame:
        return (df.where(since_year("date_heure_debut", FIRST_EVENT_YEAR)
                         & (F.col("date_heure_fin") > F.col("date_heure_debut")))
                .select(strip_text("nom_expl").alias("feeder"),
                        F.col("date_heure_debut").alias("start"),
                        F.col("date_heure_fin").alias("end"), F.lit(label).alias("source"))
                .where(F.col("feeder").isNotNull()))
    return part(src.incidents, "incident").unionByName(part(src.manoeuvres, "Manoeuvre"))


def outage_islands_per_feeder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuous periods without supply per feeder."""
    return islands.outage_islands(outage_intervals(common.sources(spark, source_dir)))


# DuckDB statements of the same results over the raw tables.

_S = common.sql_strip

FEEDER_MONTHLY_ENERGY_SQL = f"""
WITH p AS (SELECT {_S('depart')} AS depart, {common.sql_month('date_mois')} AS month,
                  coalesce(sum(energie), 0.0) AS energie, count(*) AS energy_rows
           FROM ({common.ENERGY_ROWS_SQL}) e WHERE {_S('depart')} IS NOT NULL GROUP BY 1, 2)
SELECT depart, month, energie, energy_rows,
       energie / nullif(sum(energie) OVER (PARTITION BY month), 0) AS share FROM p
"""

ENERGY_BY_DIRECTORATE_MONTH_SQL = f"""
SELECT libelle_direction, {common.sql_month('date_releve')} AS month,
       coalesce(sum({common.sql_nan_null('energie_livree')}), 0.0) AS energie, count(*) AS readings,
       count(DISTINCT {_S('libelle_depart')}) AS feeders,
       count(DISTINCT {_S('libelle_ouvrage')}) AS substations
FROM feeder_readings WHERE date_releve >= TIMESTAMP '2025-01-01 00:00:00' GROUP BY 1, 2
"""

FEEDER_RELIABILITY_YEAR_SQL = f"""
SELECT ouvrage, annee, count(*) FILTER (WHERE typologie = 'incident') AS incidents,
       count(*) FILTER (WHERE typologie = 'Manoeuvre') AS manoeuvres,
       coalesce(sum(duree), 0.0) AS outage_minutes, coalesce(sum(end_mwh_2), 0.0) AS end_kwh_2
FROM ({common.OUTAGE_EVENTS_SQL}) e GROUP BY 1, 2
"""

TOP_FEEDERS_BY_UNSERVED_ENERGY_SQL = f"""
WITH p AS (SELECT {_S('ouvrage')} AS ouvrage, coalesce(sum(end_mwh_2), 0.0) AS end_kwh_2,
                  count(*) AS events
           FROM ({common.OUTAGE_EVENTS_SQL}) e
           WHERE annee = 2025 AND {_S('ouvrage')} IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY end_kwh_2 DESC, ouvrage ASC) AS INTEGER) AS rank,
       ouvrage, end_kwh_2, events
FROM p ORDER BY end_kwh_2 DESC, ouvrage ASC LIMIT 20
"""

_RAW_EVENTS = """
SELECT 'incident' AS typologie, date_heure_debut, date_heure_fin, puissance_coupee, energie_non_dist
FROM incidents
UNION ALL
SELECT 'Manoeuvre', date_heure_debut, date_heure_fin, puissance_coupee, energie_non_dist FROM manoeuvres
"""

UNSERVED_ENERGY_SOURCE_VS_COMPUTED_SQL = f"""
WITH r AS (SELECT *, puissance_coupee * coalesce({common.sql_seconds('date_heure_debut', 'date_heure_fin')}
                                                 / 3600.0, 0.0) AS computed
           FROM ({_RAW_EVENTS}) x WHERE date_heure_debut >= TIMESTAMP '2020-01-01 00:00:00')
SELECT typologie, {common.sql_month('date_heure_debut')} AS month, count(*) AS rows,
       coalesce(sum(energie_non_dist), 0.0) AS source_kwh, coalesce(sum(computed), 0.0) AS computed_kwh,
       count(*) FILTER (WHERE energie_non_dist IS NOT NULL AND computed IS NOT NULL) AS both_rows,
       coalesce(sum(abs(energie_non_dist - computed))
                FILTER (WHERE energie_non_dist IS NOT NULL AND computed IS NOT NULL), 0.0) AS abs_diff_kwh
FROM r GROUP BY 1, 2
"""

ROLLING_FORECAST_BACKTEST_SQL = f"""
WITH m AS ({common.MONTHLY_SQL})
SELECT c.m AS cutoff_month, CAST(h AS INTEGER) AS horizon, t.m AS target_month, c.energie AS forecast,
       t.energie AS actual, abs(t.energie - c.energie) / nullif(abs(t.energie), 0) AS ape
FROM m c, (VALUES (1), (2)) hz(h), m t
WHERE t.m = CAST(c.m + to_months(CAST(h AS INTEGER)) AS DATE)
"""

READINGS_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT *, count(*) AS n FROM feeder_readings GROUP BY ALL)
SELECT {common.sql_month('date_releve')} AS month, sum(n)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE energie_livree IS NULL), 0)::BIGINT AS null_energy,
       coalesce(sum(n) FILTER (WHERE isnan(energie_livree)), 0)::BIGINT AS nan_energy,
       coalesce(sum(n) FILTER (WHERE energie_livree < 0 AND NOT isnan(energie_livree)), 0)::BIGINT
         AS negative_energy,
       (sum(n) - count(*))::BIGINT AS repeated_rows,
       count(DISTINCT {_S('libelle_depart')})::BIGINT AS feeders
FROM d GROUP BY 1
"""

HISTORY_LIVE_OVERLAP_SQL = f"""
WITH h AS (SELECT {common.sql_month('date_mois')} AS month, energie, {_S('depart')} AS f
           FROM ({common.HISTORY_CLEAN_SQL}) x),
l AS (SELECT date_mois AS month, energie, {_S('depart')} AS f FROM ({common.LIVE_READINGS_SQL}) y),
hs AS (SELECT month, count(*) AS history_rows, coalesce(sum(energie), 0.0) AS history_energy
       FROM h GROUP BY 1),
ls AS (SELECT month, count(*) AS live_rows, coalesce(sum(energie), 0.0) AS live_energy FROM l GROUP BY 1),
fb AS (SELECT month, count(*) AS feeders_both FROM
       (SELECT DISTINCT month, f FROM h WHERE f IS NOT NULL
        INTERSECT SELECT DISTINCT month, f FROM l WHERE f IS NOT NULL) z GROUP BY 1)
SELECT hs.month, history_rows, live_rows, history_energy, live_energy,
       coalesce(feeders_both, 0) AS feeders_both
FROM hs JOIN ls USING (month) LEFT JOIN fb USING (month)
"""


def _dup_sql(table: str, label: str, columns: str) -> str:
    stripped = columns.replace("imputation", f"{_S('imputation')} AS imputation")
    return f"""
SELECT '{label}' AS typologie, r.month, raw_rows, distinct_rows, distinct_after_strip FROM
 (SELECT {common.sql_month('date_heure_debut')} AS month, count(*) AS raw_rows FROM {table} GROUP BY 1) r
 JOIN (SELECT {common.sql_month('date_heure_debut')} AS month, count(*) AS distinct_rows
       FROM (SELECT DISTINCT * FROM {table}) d GROUP BY 1) d ON r.month IS NOT DISTINCT FROM d.month
 JOIN (SELECT {common.sql_month('date_heure_debut')} AS month, count(*) AS distinct_after_strip
       FROM (SELECT DISTINCT {stripped} FROM {table}) s GROUP BY 1) s
   ON r.month IS NOT DISTINCT FROM s.month"""


_INC_COLS = ("nom_abrege_d, poste_nom_site, date_heure_debut, date_heure_fin, nom_expl, imputation, "
             "puissance_coupee, energie_non_dist, lieu_defaut_hta, reen_mode, resp_incident, "
             "signalisation, cause, code_origine_bcc")
_MAN_COLS = ("date_heure_debut, date_heure_fin, nom_abrege_d, poste_nom_site, nom_expl, lieu_defaut_hta, "
             "puissance_coupee, duree_manoeuvres_travaux_mn, energie_non_dist, nature, imputation, "
             "resp_end, niveau_tension")

DUPLICATE_EVENT_REPORT_SQL = (_dup_sql("incidents", "incident", _INC_COLS) + "\nUNION ALL\n"
                              + _dup_sql("manoeuvres", "Manoeuvre", _MAN_COLS))


def _unknown_sql(column: str, table: str, key: str) -> str:
    return f"""
SELECT '{column}' AS code_column, {column} AS code, count(*) AS rows,
       count(*) FILTER (WHERE date_heure_debut >= TIMESTAMP '2020-01-01 00:00:00') AS rows_since_2020
FROM incidents WHERE {column} IS NULL OR {column} NOT IN (SELECT {key} FROM {table}) GROUP BY 1, 2"""


UNKNOWN_CODE_REPORT_SQL = "\nUNION ALL\n".join([
    _unknown_sql("signalisation", "signal_codes", "code_signal"),
    _unknown_sql("cause", "cause_codes", "code_cause"),
    _unknown_sql("code_origine_bcc", "origin_codes", "code_origine_bcc")])

UNMATCHED_IMPUTATION_REPORT_SQL = f"""
SELECT typologie, imputation, count(*) AS events, sum(end_mwh_2) AS end_mwh_2
FROM ({common.OUTAGE_EVENTS_SQL}) e
WHERE imputation NOT IN (SELECT imputation FROM ({common.STRUCTURES_CLEAN_SQL}) s
                         WHERE segment IS NOT NULL AND imputation IS NOT NULL)
GROUP BY 1, 2
"""

FEEDER_READING_GAPS_SQL = f"""
SELECT depart, first_month, last_month, months_present,
       CAST(datediff('month', first_month, last_month) + 1 - months_present AS INTEGER) AS missing_months
FROM (SELECT {_S('depart')} AS depart, min(date_mois) AS first_month, max(date_mois) AS last_month,
             CAST(count(DISTINCT date_mois) AS INTEGER) AS months_present
      FROM ({common.LIVE_READINGS_SQL}) l WHERE {_S('depart')} IS NOT NULL GROUP BY 1) x
"""

LATE_READINGS_REPORT_SQL = f"""
WITH r AS (SELECT *, {common.sql_month('date_releve')} AS month FROM feeder_readings
           WHERE date_releve IS NOT NULL),
f AS (SELECT *, date_saisie >= CAST(month + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP) AS late FROM r)
SELECT month, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       coalesce(sum({common.sql_nan_null('energie_livree')}) FILTER (WHERE late), 0.0) AS late_energy
FROM f GROUP BY 1
"""

MISDATED_HISTORY_ROWS_SQL = f"""
SELECT date_mois, depart, energie, {common.sql_month('date_mois')} AS month_start,
       CAST(day(date_mois) AS INTEGER) AS day
FROM ({common.HISTORY_CLEAN_SQL}) h WHERE day(date_mois) <> 1
"""

EVENT_REJECTS_SQL = """
SELECT 'incident' AS typologie, date_heure_debut, date_heure_fin, nom_expl, imputation,
       CASE WHEN date_heure_debut IS NULL OR date_heure_debut < TIMESTAMP '2020-01-01 00:00:00'
              THEN 'start_before_2020'
            WHEN signalisation IS NULL OR signalisation NOT IN (SELECT code_signal FROM signal_codes)
              OR cause IS NULL OR cause NOT IN (SELECT code_cause FROM cause_codes)
              OR code_origine_bcc IS NULL
              OR code_origine_bcc NOT IN (SELECT code_origine_bcc FROM origin_codes)
              THEN 'unknown_code'
            WHEN imputation IS NULL THEN 'null_imputation' END AS reason
FROM incidents WHERE reason IS NOT NULL
UNION ALL
SELECT 'Manoeuvre', date_heure_debut, date_heure_fin, nom_expl, imputation,
       CASE WHEN date_heure_debut IS NULL OR date_heure_debut < TIMESTAMP '2020-01-01 00:00:00'
              THEN 'start_before_2020'
            WHEN imputation IS NULL THEN 'null_imputation'
            WHEN resp_end IS NULL THEN 'null_resp_end' END AS reason
FROM manoeuvres WHERE reason IS NOT NULL
"""

OUTAGE_ISLANDS_PER_FEEDER_SQL = f"""
WITH i AS (
  SELECT {_S('nom_expl')} AS feeder, date_heure_debut AS s, date_heure_fin AS e, 'incident' AS src
  FROM incidents WHERE date_heure_debut >= TIMESTAMP '2020-01-01 00:00:00'
    AND date_heure_fin > date_heure_debut
  UNION ALL
  SELECT {_S('nom_expl')}, date_heure_debut, date_heure_fin, 'Manoeuvre' FROM manoeuvres
  WHERE date_heure_debut >= TIMESTAMP '2020-01-01 00:00:00' AND date_heure_fin > date_heure_debut),
p AS (SELECT *, max(e) OVER (PARTITION BY feeder ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM i WHERE feeder IS NOT NULL),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
                  OVER (PARTITION BY feeder ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island FROM p)
SELECT feeder, min(s) AS island_start, max(e) AS island_end, count(*) AS events,
       count(*) FILTER (WHERE src = 'incident') AS incidents,
       count(*) FILTER (WHERE src = 'Manoeuvre') AS manoeuvres
FROM g GROUP BY feeder, island
"""


def energy_forecast_model(spark: SparkSession, source_dir: str, test_from=None) -> DataFrame:
    """Learned energy forecast of the two months from the open one on, and how it did on past months.

    Only complete months (before the open month of the run date) are used; the last six are held out.
    """
    src = common.sources(spark, source_dir)
    cur = common.RUN_DATE.replace(day=1)
    per = reports.feeder_monthly_energy(common.energy_rows(src)).where(
        F.col("month") < F.lit(cur).cast("date"))
    return forecast_model.energy_forecast(per, test_from or add_months(cur, -6), cur)


def incident_cause_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted cause of every incident with a known cause, with its train or held-out split."""
    from voltmetrics.operators import cause_classifier
    src = common.sources(spark, source_dir)
    return cause_classifier.cause_predictions(src.incidents, src.cause_codes)


def fault_cause_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted cause of every fault whose cause was found on site, with its train or held-out split."""
    from voltmetrics.operators import cause_classifier
    src = common.sources(spark, source_dir)
    return cause_classifier.cause_predictions(src.fault_records, src.cause_codes)
