"""Outage time by segment and by feeder, load peaks, and incidents during works."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from voltmetrics.operators import indicators, overlaps, scorecards
from voltmetrics.plans import common, events


def segment_outage_time_vs_objective(spark: SparkSession, source_dir: str,
                                     as_of: dt.date = common.RUN_DATE) -> DataFrame:
    """Monthly scorecard of each segment's outage minutes beside the grid's objective."""
    src = common.sources(spark, source_dir)
    return scorecards.segment_outage_time(
        events.events_with_segments(spark, source_dir), indicators.structures_clean(src.org_structures),
        events.power_series(src, as_of), src.tmc_objectives)


def feeder_own_outage_time(spark: SparkSession, source_dir: str, as_of: dt.date = common.RUN_DATE) -> DataFrame:
    """How long each feeder was without supply each month, measured against its own energy."""
    src = common.sources(spark, source_dir)
    return scorecards.feeder_own_outage_time(common.energy_rows(src), common.energy_anchor_rows(src),
                                             common.outage_events(src, ranked=False), as_of)


def interrupted_load_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most load cut off at one moment of each day, per directorate."""
    src = common.sources(spark, source_dir)
    return overlaps.interrupted_load_peaks(src.incidents, src.manoeuvres)


def incidents_during_works(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents to review because works were open on the same feeder when they began."""
    src = common.sources(spark, source_dir)
    return overlaps.incidents_during_works(src.incidents, src.manoeuvres)


# DuckDB statements of the same results over the raw tables.

SEGMENT_OUTAGE_TIME_VS_OBJECTIVE_SQL = f"""
WITH p AS ({common.sql_power(common.RUN_DATE, 2)}),
s AS ({common.STRUCTURES_CLEAN_SQL}),
u AS (SELECT s.segment, e.debut_mois AS m, sum(e.end_mwh_2) AS kwh
      FROM ({common.OUTAGE_EVENTS_SQL}) e JOIN s USING (imputation) WHERE s.segment IS NOT NULL GROUP BY 1, 2),
t AS (SELECT p.m, p.annee, p.mois, g.segment, coalesce(u.kwh, 0) / 1000 / nullif(p.PmoyH, 0) * 60 AS tmc_minutes
      FROM p CROSS JOIN (SELECT DISTINCT segment FROM s WHERE segment IS NOT NULL) g
      LEFT JOIN u ON u.m = p.m AND u.segment = g.segment)
SELECT annee, mois, segment, tmc_minutes,
       (SELECT sum(coalesce(b.tmc_minutes, 0)) FROM t b
        WHERE b.segment = t.segment AND b.annee = t.annee AND b.m <= t.m) AS tmc_ytd,
       CASE WHEN EXISTS (SELECT 1 FROM tmc_objectives o WHERE {common.sql_month('o.debut_mois')} = t.m)
            THEN (SELECT coalesce(sum(o.objectif_tmc), 0) FROM tmc_objectives o
                  WHERE o.debut_mois BETWEEN date_trunc('year', t.m) AND last_day(t.m)) END AS objective_ytd
FROM t
"""

FEEDER_OWN_OUTAGE_TIME_SQL = f"""
WITH e AS (SELECT {common.sql_strip('depart')} AS feeder, {common.sql_month('date_mois')} AS month,
                  coalesce(sum(energie), 0) AS energie FROM ({common.ENERGY_ROWS_SQL}) r GROUP BY 1, 2),
o AS (SELECT {common.sql_strip('ouvrage')} AS feeder, debut_mois AS month, count(*) AS outages,
             coalesce(sum(end_mwh_2), 0) AS unserved_kwh FROM ({common.OUTAGE_EVENTS_SQL}) v GROUP BY 1, 2),
j AS (SELECT feeder, month, coalesce(energie, 0) AS energie, coalesce(outages, 0) AS outages,
             coalesce(unserved_kwh, 0) AS unserved_kwh FROM e FULL JOIN o USING (feeder, month))
SELECT *, CASE WHEN energie > 0 THEN unserved_kwh / (energie / 672) * 60 END AS outage_minutes
FROM j WHERE month IN (SELECT m FROM ({common.sql_power(common.RUN_DATE, 0)}) p)
"""

# The load only rises when an outage starts or a day begins, or when a negative load ends.
INTERRUPTED_LOAD_PEAKS_SQL = """
WITH o AS (SELECT nom_abrege_d AS dr, date_heure_debut AS a, date_heure_fin AS b,
                  CAST(puissance_coupee AS DECIMAL(28, 6)) AS load
           FROM (SELECT DISTINCT * FROM incidents) i
           UNION ALL
           SELECT nom_abrege_d, date_heure_debut, date_heure_fin, CAST(puissance_coupee AS DECIMAL(28, 6))
           FROM (SELECT DISTINCT * FROM manoeuvres) m),
k AS (SELECT * FROM o WHERE a >= TIMESTAMP '2020-01-01' AND b > a AND load IS NOT NULL),
d AS (SELECT *, unnest(generate_series(date_trunc('day', a), date_trunc('day', b - INTERVAL 1 MICROSECOND),
                                       INTERVAL 1 DAY)) AS day FROM k),
t AS (SELECT DISTINCT dr, day, greatest(a, day) AS moment FROM d
      UNION SELECT dr, day, b FROM d WHERE b < day + INTERVAL 1 DAY),
s AS (SELECT t.dr, t.day, t.moment, sum(d.load) AS load
      FROM t JOIN d ON d.dr = t.dr AND d.day = t.day AND d.a <= t.moment AND t.moment < d.b GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY dr, day ORDER BY load DESC, moment) AS nth FROM s)
SELECT dr, CAST(day AS DATE), CAST(load AS DOUBLE), moment,
       (SELECT count(*) FROM d WHERE d.dr = r.dr AND d.day = r.day)
FROM r WHERE nth = 1
"""

INCIDENTS_DURING_WORKS_SQL = f"""
WITH i AS (SELECT row_number() OVER () AS id, {common.sql_strip('nom_expl')} AS feeder, *
           FROM (SELECT DISTINCT * FROM incidents) x WHERE date_heure_debut >= TIMESTAMP '2020-01-01'),
w AS (SELECT {common.sql_strip('nom_expl')} AS feeder, date_heure_debut AS a, date_heure_fin AS b
      FROM (SELECT DISTINCT * FROM manoeuvres) y)
SELECT i.feeder, i.date_heure_debut, i.imputation, i.puissance_coupee, count(*) AS works_open, max(w.a) AS works_start
FROM i JOIN w ON w.feeder = i.feeder AND w.a <= i.date_heure_debut AND i.date_heure_debut < w.b
GROUP BY i.id, 1, 2, 3, 4
"""
