"""Energy queries: extracts, monthly series, year-to-date, power and forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmetrics.functions.calendar import month_abbrev_year
from voltmetrics.operators import energy
from voltmetrics.plans import common, publish

MONTHLY_COLUMNS = ["annee", "mois", "energie", "nombre_heures"]


def live_readings_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live readings from 2025 on, aligned to month starts published as ``db_tcel_hta``."""
    return publish.replace_table(common.live_extract(common.sources(spark, source_dir)), publish.READINGS_TABLE)


def history_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The energy-history workbook as the job uses it."""
    return common.history(common.sources(spark, source_dir))


def energy_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """History and live rows as one energy table with calendar columns."""
    src = common.sources(spark, source_dir)
    return energy.with_energy_calendar(common.energy_rows(src), common.energy_anchor_rows(src))


def monthly_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy and countable hours per calendar month."""
    return common.monthly(common.sources(spark, source_dir)).select(*MONTHLY_COLUMNS)


def trim_open_months(spark: SparkSession, source_dir: str,
                     as_of: dt.date = dt.date(2025, 9, 3)) -> DataFrame:
    """Monthly energy without the months still open on ``as_of``.

    The default run date falls before the grace day, so both August and
    September 2025 are open.
    """
    return energy.trim_open_months(common.monthly(common.sources(spark, source_dir)), as_of) \
        .select(*MONTHLY_COLUMNS)


def ytd_energy_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date energy and hours over every month, no trimming."""
    return energy.ytd_energy_hours(common.monthly(common.sources(spark, source_dir))) \
        .select(*MONTHLY_COLUMNS, "energie_Cumul", "NBH_Cumul")


def monthly_power(spark: SparkSession, source_dir: str,
                  as_of: dt.date = common.RUN_DATE) -> DataFrame:
    """Trimmed monthly series, YTD sums, four average powers and two forecast months."""
    return energy.monthly_power(common.monthly(common.sources(spark, source_dir)), as_of) \
        .select(*energy.POWER_COLUMNS)


def carry_forward_forecast(spark: SparkSession, source_dir: str,
                           as_of: dt.date = common.RUN_DATE, horizon: int = 6) -> DataFrame:
    """The six months after the last complete month, repeating its energy."""
    return energy.carry_forward_forecast(common.monthly(common.sources(spark, source_dir)),
                                         as_of, horizon).select(*energy.POWER_COLUMNS)


def latest_months(spark: SparkSession, source_dir: str,
                  as_of: dt.date = common.RUN_DATE) -> DataFrame:
    """The five latest complete months, newest first."""
    trimmed = energy.trim_open_months(common.monthly(common.sources(spark, source_dir)), as_of)
    return energy.latest_months(trimmed, 5)


def month_total_per_reading(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every energy row with its month's total energy and the implied average power (kW)."""
    rows = common.energy_rows(common.sources(spark, source_dir))
    return energy.month_total_per_reading(rows.withColumn("mois_mmm_aa", month_abbrev_year("date_mois")))


# DuckDB statements of the same results over the raw tables.

LIVE_READINGS_EXTRACT_SQL = common.LIVE_READINGS_SQL

HISTORY_CLEAN_SQL = common.HISTORY_CLEAN_SQL

ENERGY_READINGS_SQL = f"""
WITH e AS ({common.ENERGY_ROWS_SQL}), a AS (SELECT min(date_mois) AS anchor FROM e)
SELECT date_mois, energie, depart, poste_source, annee, {common.sql_month('date_mois')} AS debut_mois,
       lpad(CAST(week(date_mois) AS VARCHAR), 2, '0') AS numsem_iso,
       CAST(year(date_mois) AS INTEGER) AS annee_iso, strftime(date_mois, '%b') AS mois_mmm,
       strftime(date_mois, '%b-%y') AS mois_mmm_aa,
       CAST(floor(datediff('day', anchor, date_mois) / 7) + 1 AS INTEGER) AS rg_semaine,
       CAST(year(date_mois) AS VARCHAR) || ' - S ' || lpad(CAST(week(date_mois) AS VARCHAR), 2, '0')
         AS num_sem,
       CAST(month(date_mois) AS INTEGER) AS num_mois, strftime(date_mois, '%Y-%m') AS mois
FROM e, a
"""

MONTHLY_ENERGY_SQL = f"SELECT annee, mois, energie, nombre_heures FROM ({common.MONTHLY_SQL}) x"

TRIM_OPEN_MONTHS_SQL = f"""
WITH monthly AS ({common.MONTHLY_SQL})
SELECT annee, mois, energie, nombre_heures FROM monthly
WHERE m < DATE '2025-08-01' OR (SELECT max(m) FROM monthly) > DATE '2025-09-01'
"""

YTD_ENERGY_HOURS_SQL = f"""
SELECT annee, mois, energie, nombre_heures,
       sum(energie) OVER (PARTITION BY annee ORDER BY m ROWS UNBOUNDED PRECEDING) AS energie_Cumul,
       CAST(sum(nombre_heures) OVER (PARTITION BY annee ORDER BY m ROWS UNBOUNDED PRECEDING)
            AS INTEGER) AS NBH_Cumul
FROM ({common.MONTHLY_SQL}) x
"""

_POWER_OUT = ("annee, mois, energie, nombre_heures, energie_Cumul, NBH_Cumul, "
              "PmoyJ, PmoyH, PmoyM, PmoyA")

MONTHLY_POWER_SQL = f"SELECT {_POWER_OUT} FROM ({common.sql_power(common.RUN_DATE, 2)}) p"

CARRY_FORWARD_FORECAST_SQL = (
    f"SELECT {_POWER_OUT} FROM ({common.sql_power(common.RUN_DATE, 6)}) p WHERE is_fc")

LATEST_MONTHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY m DESC) AS INTEGER) AS rank, annee, mois, energie
FROM ({common.sql_power(common.RUN_DATE, 0)}) p ORDER BY m DESC LIMIT 5
"""

MONTH_TOTAL_PER_READING_SQL = f"""
WITH r AS ({ENERGY_READINGS_SQL}),
t AS (SELECT mois_mmm_aa, coalesce(sum(energie), 0.0) AS energie_mois FROM r GROUP BY mois_mmm_aa),
h AS (SELECT r.*, CAST(CASE WHEN energie IS NOT NULL THEN day(last_day(date_mois)) * 24 ELSE 0 END
                       AS INTEGER) AS nombre_heures FROM r)
SELECT h.date_mois, h.depart, h.energie, h.mois_mmm_aa, t.energie_mois, h.nombre_heures,
       t.energie_mois / nullif(h.nombre_heures, 0) AS pmoym_kw
FROM h LEFT JOIN t USING (mois_mmm_aa)
"""
