"""The three source extracts: live readings, decoded incidents, manoeuvres.

These are the relations the job pulls from the operational databases.  Each
one filters on a time range first, so the predicate reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmetrics.functions.calendar import month_start, since_year
from voltmetrics.functions.durations import whole_minutes
from voltmetrics.functions.text import rstrip_text

FIRST_LIVE_YEAR = 2025   # live readings are taken from this year on
FIRST_EVENT_YEAR = 2020  # incidents, manoeuvres and history are kept from this year on


def nan_to_null(col: str):
    """Spark treats NaN as a number; the job treats it as a missing value."""
    return F.nanvl(F.col(col), F.lit(None).cast("double"))


def live_readings_extract(readings: DataFrame, first_year: int = FIRST_LIVE_YEAR) -> DataFrame:
    """Feeder readings from ``first_year`` on, aligned to month starts; repeats kept."""
    return (readings
            .where(since_year("date_releve", first_year))
            .select(month_start("date_releve").alias("date_mois"),
                    nan_to_null("energie_livree").alias("energie"),
                    F.col("libelle_depart").alias("depart"),
                    F.col("libelle_ouvrage").alias("poste_source"),
                    F.year("date_releve").alias("annee")))


def decode_codes(incidents: DataFrame, signal: DataFrame, cause: DataFrame,
                 origin: DataFrame) -> DataFrame:
    """Inner star join of incidents to the three code tables.

    A null or unknown code drops the incident.  The code tables are small
    dimensions; Spark broadcasts them when their scan statistics stay under
    ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
    otherwise.
    """
    sig = signal.select(F.col("code_signal"), F.col("description").alias("signal_description"))
    cau = cause.select(F.col("code_cause"), F.col("description").alias("cause_description"))
    ori = origin.select(F.col("code_origine_bcc").alias("_code_origine"),
                        F.col("description").alias("origin_description"))
    return (incidents
            .join(sig, incidents["signalisation"] == sig["code_signal"], "inner")
            .join(cau, incidents["cause"] == cau["code_cause"], "inner")
            .join(ori, incidents["code_origine_bcc"] == ori["_code_origine"], "inner")
            .select(*[incidents[c] for c in incidents.columns],
                    "signal_description", "cause_description", "origin_description"))


INCIDENT_EXTRACT_COLUMNS = ["dr", "poste_source", "date_heure_debut", "date_heure_fin", "ouvrage",
                            "imputation", "puissance_coupee", "duree_incident", "end_mwh",
                            "signalisation", "lieu_defaut_hta", "reen_mode", "respo", "origine",
                            "cause"]


def incident_extract(incidents: DataFrame, signal: DataFrame, cause: DataFrame, origin: DataFrame,
                     first_year: int = FIRST_EVENT_YEAR) -> DataFrame:
    """Incidents from ``first_year`` on with decoded codes, whole-minute duration and
    the source's unserved energy in MWh.  Published raw as ``db_inci_htb``."""
    recent = incidents.where(since_year("date_heure_debut", first_year))
    decoded = decode_codes(recent, signal, cause, origin)
    return decoded.select(
        F.col("nom_abrege_d").alias("dr"),
        F.col("poste_nom_site").alias("poste_source"),
        "date_heure_debut", "date_heure_fin",
        F.col("nom_expl").alias("ouvrage"),
        "imputation", "puissance_coupee",
        whole_minutes("date_heure_debut", "date_heure_fin").alias("duree_incident"),
        (F.col("energie_non_dist").cast("double") / F.lit(1000.0)).alias("end_mwh"),
        F.col("signal_description").alias("signalisation"),
        "lieu_defaut_hta", "reen_mode",
        rstrip_text("resp_incident").alias("respo"),
        F.col("origin_description").alias("origine"),
        F.col("cause_description").alias("cause"))


MANOEUVRE_EXTRACT_COLUMNS = ["date_heure_debut", "date_heure_fin", "nom_abrege_d", "poste_nom_site",
                             "nom_expl", "lieu_defaut_hta", "puissance_coupee",
                             "duree_manoeuvres_travaux_mn", "energie_non_dist", "nature",
                             "imputation", "resp_end", "niveau_tension"]


def manoeuvre_extract(manoeuvres: DataFrame, first_year: int = FIRST_EVENT_YEAR) -> DataFrame:
    """Manoeuvres from ``first_year`` on, thirteen columns unchanged.  Published as
    ``db_man_htb_hta_2``."""
    return manoeuvres.where(since_year("date_heure_debut", first_year)).select(
        *MANOEUVRE_EXTRACT_COLUMNS)
