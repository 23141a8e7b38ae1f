"""Outage events: incidents and manoeuvres cleaned, costed and put on the calendar.

Both extracts are deduplicated on every extracted column before any column
is stripped or dropped, so two rows that differ only in padding survive as two
events.  Deduplication is the one shuffle here; it hashes whole rows, so a hot
feeder or charge unit does not concentrate work on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmetrics.functions import calendar as cal
from voltmetrics.functions import durations as du
from voltmetrics.functions.text import strip_text
from voltmetrics.sources.extracts import FIRST_EVENT_YEAR

INCIDENT_LABEL = "incident"
MANOEUVRE_LABEL = "Manoeuvre"


def _costed(df: DataFrame, threshold: float) -> DataFrame:
    minutes = du.elapsed_minutes("date_heure_debut", "date_heure_fin")
    hours = du.elapsed_hours("date_heure_debut", "date_heure_fin")
    return (df.withColumn("_minutes", minutes)
            .withColumn("_hours", hours)
            .withColumn("_end", du.unserved_energy("puissance_coupee", "_hours"))
            .withColumn("_end2", du.short_outage_exclusion("_minutes", "_end", threshold)))


def incident_events(extract: DataFrame,
                    threshold: float = du.SHORT_OUTAGE_MINUTES) -> DataFrame:
    """Cleaned incidents: distinct, with a charge unit, unserved energy recomputed (kWh).

    ``duree`` is the whole-minute duration of the extract; the short-outage test
    uses the exact fractional minutes.
    """
    e = _costed(extract.distinct().where(keeps_incident(extract)), threshold)
    return e.select(
        "date_heure_debut",
        F.col("duree_incident").cast("double").alias("duree"),
        strip_text("imputation").alias("imputation"),
        F.col("poste_source").alias("poste"),
        "ouvrage",
        F.col("_end").alias("end_mwh"),
        F.col("_end2").alias("end_mwh_2"),
        "respo", "puissance_coupee",
        F.col("cause").alias("cause_incident"),
        "signalisation",
        F.to_date("date_heure_debut").alias("date"),
        du.time_of_day("date_heure_debut").alias("heure"),
        F.lit(INCIDENT_LABEL).alias("typologie"))


def manoeuvre_events(extract: DataFrame,
                     threshold: float = du.SHORT_OUTAGE_MINUTES) -> DataFrame:
    """Cleaned manoeuvres: distinct, with a charge unit and a responsible party.

    ``duree`` is the exact fractional duration in minutes (0 when open-ended).
    """
    e = _costed(extract.distinct().where(keeps_manoeuvre(extract)), threshold)
    return e.select(
        "date_heure_debut",
        F.col("_minutes").alias("duree"),
        strip_text("imputation").alias("imputation"),
        F.col("_end").alias("end_mwh"),
        F.col("_end2").alias("end_mwh_2"),
        "puissance_coupee",
        F.col("nature").alias("nature_manoeuvre"),
        F.col("nom_expl").alias("ouvrage"),
        F.col("poste_nom_site").alias("poste"),
        F.to_date("date_heure_debut").alias("date"),
        du.time_of_day("date_heure_debut").alias("heure"),
        F.lit(MANOEUVRE_LABEL).alias("typologie"))


EVENT_COLUMNS = ["date_heure_debut", "duree", "imputation", "poste", "ouvrage", "end_mwh",
                 "end_mwh_2", "respo", "puissance_coupee", "cause_incident", "signalisation",
                 "date", "heure", "typologie", "nature_manoeuvre"]

CALENDAR_COLUMNS = ["annee", "debut_semaine", "debut_mois", "annee_mois", "mois", "mois_mmm",
                    "num_mois", "mois_mmm_aa", "numsem_iso", "annee_iso", "rg_semaine", "semaine",
                    "yearstart", "yearstartday", "semaine_full"]


def keeps_incident(df: DataFrame):
    """Row-level condition for an incident to become an event."""
    return F.col("imputation").isNotNull()


def keeps_manoeuvre(df: DataFrame):
    """Row-level condition for a manoeuvre to become an event."""
    return F.col("imputation").isNotNull() & F.col("resp_end").isNotNull()


def first_event_dates(incident_extract: DataFrame, manoeuvre_extract: DataFrame) -> DataFrame:
    """Start dates of every row that becomes an event, before deduplication.

    The earliest week of the event table only depends on these dates, and a
    minimum ignores repeats, so the anchor of ``rg_semaine`` is computed from
    here with one partial aggregate instead of a second deduplication shuffle.
    """
    i = incident_extract.where(keeps_incident(incident_extract))
    m = manoeuvre_extract.where(keeps_manoeuvre(manoeuvre_extract))
    return (i.select(F.to_date("date_heure_debut").alias("date"))
            .unionByName(m.select(F.to_date("date_heure_debut").alias("date"))))


def outage_events(incidents: DataFrame, manoeuvres: DataFrame,
                  first_year: int = FIRST_EVENT_YEAR,
                  anchor_dates: DataFrame | None = None, ranked: bool = True) -> DataFrame:
    """Both kinds in one table from ``first_year`` on, with fifteen calendar columns.

    Columns missing on one side are null.  ``rg_semaine`` counts weeks from the
    earliest week start of the whole table (a broadcast one-row minimum);
    ``anchor_dates`` (see :func:`first_event_dates`) supplies the dates it is
    taken from when a cheaper plan than the events themselves is at hand.
    Without ``ranked`` that column is left out, which saves a pass over the events.
    """
    both = (incidents.unionByName(manoeuvres, allowMissingColumns=True)
            .withColumn("nature_manoeuvre", strip_text("nature_manoeuvre"))
            .where(F.col("date") >= cal.date_literal(dt.date(first_year, 1, 1)))
            .select(*EVENT_COLUMNS))
    d = F.col("date")
    dated = both.select(
        *EVENT_COLUMNS,
        F.year(d).alias("annee"),
        cal.week_start(d).alias("debut_semaine"),
        cal.month_start(d).alias("debut_mois"),
        cal.year_month_compact(d).alias("annee_mois"),
        cal.year_month_dash(d).alias("mois"),
        cal.month_abbrev(d).alias("mois_mmm"),
        F.month(d).alias("num_mois"),
        cal.month_abbrev_year(d).alias("mois_mmm_aa"),
        cal.iso_week_number(d).alias("numsem_iso"),
        F.year(d).alias("annee_iso"),
        F.concat(F.lit("Sem "), cal.iso_week_number(d)).alias("semaine"),
        cal.year_start(d).alias("yearstart"),
        cal.weekday_monday_one(cal.year_start(d)).alias("yearstartday"),
        cal.iso_week_label(F.year(d), cal.iso_week_number(d)).alias("semaine_full"))
    if not ranked:
        return dated
    start = cal.date_literal(dt.date(first_year, 1, 1))
    anchor = (dated.agg(F.min("debut_semaine").alias("_anchor")) if anchor_dates is None
              else anchor_dates.where(F.col("date") >= start)
              .agg(cal.week_start(F.min("date")).alias("_anchor")))
    return (dated.crossJoin(F.broadcast(anchor))
            .withColumn("rg_semaine", cal.week_rank("debut_semaine", "_anchor"))
            .select(*EVENT_COLUMNS, *CALENDAR_COLUMNS))
