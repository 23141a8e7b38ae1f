"""Analyses that look across events and readings: loads, exceptional days, recurring faults, energy shifts, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from voltmetrics.operators import asof, charge_units, energy_forecast, energy_shifts, events, fault_patterns, \
    indicators, major_days, reports, unusual_months
from voltmetrics.plans import common
from voltmetrics.plans.events import EVENT_OUTAGE_MINUTES_SQL, event_outage_minutes
from voltmetrics.plans.publish import replace_table
from voltmetrics.plans.reports import FEEDER_MONTHLY_ENERGY_SQL

MAJOR_DAYS_TABLE = "major_event_days"


def incident_load_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each incident with its feeder's average load at the last reading before it."""
    src = common.sources(spark, source_dir)
    return asof.incident_load_estimate(src.incidents, src.feeder_readings)


def segment_time_to_next_fault(spark: SparkSession, source_dir: str, as_of: dt.date = common.RUN_DATE) -> DataFrame:
    """How long feeders stay without a new incident after one charged to each segment."""
    src = common.sources(spark, source_dir)
    until = dt.datetime.combine(as_of, dt.time()) + dt.timedelta(days=1)
    return fault_patterns.time_to_next_fault(events.incident_events(common.incident_extract(src)),
                                             indicators.structures_clean(src.org_structures), until)


def feeders_failing_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of a substation's feeders that repeatedly fail at the same time."""
    return fault_patterns.feeders_failing_together(common.sources(spark, source_dir).incidents)


def imputation_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Likely intended charge units for events whose unit is unknown."""
    src = common.sources(spark, source_dir)
    return charge_units.imputation_suggestions(common.outage_events(src, ranked=False),
                                               indicators.structures_clean(src.org_structures))


def reliability_without_major_days(spark: SparkSession, source_dir: str, as_of: dt.date = common.RUN_DATE,
                                   database: str | None = None) -> DataFrame:
    """Yearly outage minutes with and without major event days; the days themselves go to ``major_event_days``."""
    days = major_days.daily_minutes(event_outage_minutes(spark, source_dir, as_of))
    replace_table(major_days.major_days(days), MAJOR_DAYS_TABLE, database)
    return major_days.reliability_by_year(days)


def feeder_energy_shifts(spark: SparkSession, source_dir: str, as_of: dt.date = common.RUN_DATE) -> DataFrame:
    """Spans in which each feeder's share of the grid's energy stayed level."""
    rows = common.energy_rows(common.sources(spark, source_dir))
    return energy_shifts.feeder_energy_shifts(reports.feeder_monthly_energy(rows), as_of)


def feeder_unusual_months(spark: SparkSession, source_dir: str, as_of: dt.date = common.RUN_DATE) -> DataFrame:
    """Months whose energy is far from the feeder's own level and season."""
    rows = common.energy_rows(common.sources(spark, source_dir))
    return unusual_months.feeder_unusual_months(reports.feeder_monthly_energy(rows), as_of)


def energy_forecast_by_feeder(spark: SparkSession, source_dir: str, as_of: dt.date = common.RUN_DATE) -> DataFrame:
    """Monthly energy forecasts of feeders, substations and the grid that add up."""
    src = common.sources(spark, source_dir)
    return energy_forecast.forecast_by_feeder(common.energy_rows(src), common.monthly(src), as_of)


# DuckDB statements of the same results over the raw tables.

INCIDENT_LOAD_ESTIMATE_SQL = f"""
WITH r AS (SELECT {common.sql_strip('libelle_depart')} AS feeder, date_releve AS moment, sum(energie_livree) AS energy
           FROM (SELECT DISTINCT * FROM feeder_readings) d
           WHERE date_releve IS NOT NULL AND energie_livree IS NOT NULL AND NOT isnan(energie_livree) GROUP BY 1, 2),
l AS (SELECT feeder, moment, energy * 3.6e9 / (epoch_us(moment) - epoch_us(lag(moment) OVER (PARTITION BY feeder ORDER BY moment))) AS kw
      FROM r),
i AS (SELECT DISTINCT *, {common.sql_strip('nom_expl')} AS feeder FROM incidents WHERE date_heure_debut IS NOT NULL)
SELECT i.nom_expl, i.date_heure_debut, i.puissance_coupee, l.moment, l.kw
FROM i ASOF LEFT JOIN l ON i.feeder = l.feeder AND i.date_heure_debut > l.moment
"""

SEGMENT_TIME_TO_NEXT_FAULT_SQL = f"""
WITH e AS (SELECT {common.sql_strip('ouvrage')} AS feeder, date_heure_debut AS moment, imputation
           FROM ({common.INCIDENT_EVENTS_SQL}) v WHERE date_heure_debut < TIMESTAMP '2025-09-13'),
c AS (SELECT *, lead(moment) OVER (PARTITION BY feeder ORDER BY moment) AS next FROM (SELECT DISTINCT feeder, moment FROM e) d),
s AS (SELECT DISTINCT c.feeder, c.moment, c.next, s.segment FROM c JOIN e USING (feeder, moment)
      JOIN ({common.STRUCTURES_CLEAN_SQL}) s USING (imputation) WHERE s.segment IS NOT NULL),
d AS (SELECT segment, next, CAST(floor((epoch_us(coalesce(next, TIMESTAMP '2025-09-13')) - epoch_us(moment)) / 86400e6)
             AS INTEGER) AS days FROM s),
f AS (SELECT segment, days, count(next) AS faults FROM d GROUP BY 1, 2 HAVING count(next) > 0),
r AS (SELECT f.segment, f.days, count(*) AS at_risk, any_value(f.faults) AS faults
      FROM f JOIN d ON d.segment = f.segment AND d.days >= f.days GROUP BY 1, 2)
SELECT segment, days, at_risk, faults,
       product(1 - faults / at_risk) OVER (PARTITION BY segment ORDER BY days) AS survival
FROM r
"""

FEEDERS_FAILING_TOGETHER_SQL = f"""
WITH RECURSIVE i AS (SELECT DISTINCT {common.sql_strip('poste_nom_site')} AS substation,
                            {common.sql_strip('nom_expl')} AS feeder, date_heure_debut AS at
                     FROM incidents WHERE date_heure_debut IS NOT NULL),
p AS (SELECT a.substation, a.feeder AS f, b.feeder AS g, CAST(a.at AS DATE) AS day
      FROM i a JOIN i b ON a.substation = b.substation AND a.feeder <> b.feeder
                       AND b.at BETWEEN a.at AND a.at + INTERVAL 1 HOUR),
j AS (SELECT DISTINCT substation, f, g, day FROM p UNION SELECT DISTINCT substation, g, f, day FROM p),
l AS (SELECT substation, f, g FROM j GROUP BY ALL HAVING count(*) >= 2),
reach AS (SELECT substation, f, f AS g FROM l UNION SELECT r.substation, r.f, l.g FROM reach r JOIN l
          ON l.substation = r.substation AND l.f = r.g),
n AS (SELECT substation, f, min(g) AS group_name FROM reach GROUP BY ALL)
SELECT j.substation, j.f, any_value(n.group_name), count(DISTINCT j.g), count(DISTINCT j.day)
FROM j JOIN l USING (substation, f, g) JOIN n ON n.substation = j.substation AND n.f = j.f GROUP BY 1, 2
"""

IMPUTATION_SUGGESTIONS_SQL = f"""
WITH s AS ({common.STRUCTURES_CLEAN_SQL}),
u AS (SELECT imputation, count(*) AS events, coalesce(sum(end_mwh_2), 0) AS kwh FROM ({common.OUTAGE_EVENTS_SQL}) e
      WHERE imputation NOT IN (SELECT imputation FROM s WHERE imputation IS NOT NULL) GROUP BY 1),
p AS (SELECT u.*, k.imputation AS suggestion, levenshtein(lower(u.imputation), lower(k.imputation)) AS edits
      FROM u CROSS JOIN (SELECT DISTINCT imputation FROM s WHERE imputation IS NOT NULL AND segment IS NOT NULL) k)
SELECT imputation, suggestion, edits, events, kwh FROM p
WHERE edits <= 2 AND edits = (SELECT min(q.edits) FROM p q WHERE q.imputation = p.imputation)
"""

FEEDER_UNUSUAL_MONTHS_SQL = f"""
WITH m AS (SELECT depart, month, energie, CASE WHEN energie > 0 THEN ln(energie) END AS log,
                  year(month) * 12 + month(month) AS nth, month(month) AS season_of
           FROM ({FEEDER_MONTHLY_ENERGY_SQL}) e WHERE month < DATE '2025-09-01'),
l AS (SELECT *, median(log) OVER (PARTITION BY depart ORDER BY nth RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS level FROM m),
s AS (SELECT depart, season_of, median(log - level) AS season FROM l GROUP BY 1, 2 HAVING count(log) >= 3),
d AS (SELECT m.*, s.season, median(m.log - s.season) OVER (PARTITION BY m.depart ORDER BY nth
             RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS level FROM m LEFT JOIN s USING (depart, season_of)),
t AS (SELECT depart, greatest(1.4826 * median(abs(log - level - season)), 0.01) AS typical FROM d GROUP BY 1)
SELECT depart, month, energie, exp(level + season), (log - level - season) / typical,
       abs(log - level - season) / typical > 5
FROM d JOIN t USING (depart)
"""

RELIABILITY_WITHOUT_MAJOR_DAYS_SQL = f"""
WITH d AS (SELECT CAST(date_heure_debut AS DATE) AS day, CAST(year(date_heure_debut) AS INTEGER) AS annee,
                  sum(coalesce(tmc_minutes, 0)) AS minutes FROM ({EVENT_OUTAGE_MINUTES_SQL}) e GROUP BY 1, 2),
t AS (SELECT y.annee, (SELECT CASE WHEN count(*) > 1 THEN exp(avg(ln(d.minutes)) + 2.5 * stddev_samp(ln(d.minutes))) END
                       FROM d WHERE d.minutes > 0 AND d.annee BETWEEN y.annee - 5 AND y.annee - 1) AS threshold
      FROM (SELECT DISTINCT annee FROM d) y)
SELECT annee, threshold, count(*) FILTER (minutes > threshold), sum(minutes),
       coalesce(sum(minutes) FILTER (threshold IS NULL OR minutes <= threshold), 0)
FROM d JOIN t USING (annee) GROUP BY 1, 2
"""
