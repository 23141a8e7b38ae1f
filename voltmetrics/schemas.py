"""Declared schemas of the sources and the published names of the fact table.

Sources are read with these schemas instead of inferring them, so a drifted
upstream type fails at the boundary rather than deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, TS, DT = T.StringType(), T.DoubleType(), T.IntegerType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEEDER_READINGS = _schema(
    ("libelle_direction", S), ("libelle_ouvrage", S), ("libelle_depart", S),
    ("date_releve", TS), ("energie_livree", D), ("date_saisie", TS))

ENERGY_HISTORY = _schema(
    ("DATE_MOIS", DT), ("ENERGIE", D), ("DEPART", S), ("POSTE_SOURCE", S), ("OBSERVATION", S))

INCIDENTS = _schema(
    ("nom_abrege_d", S), ("poste_nom_site", S), ("date_heure_debut", TS), ("date_heure_fin", TS),
    ("nom_expl", S), ("imputation", S), ("puissance_coupee", D), ("energie_non_dist", D),
    ("lieu_defaut_hta", S), ("reen_mode", S), ("resp_incident", S), ("signalisation", I),
    ("cause", I), ("code_origine_bcc", I))

MANOEUVRES = _schema(
    ("date_heure_debut", TS), ("date_heure_fin", TS), ("nom_abrege_d", S), ("poste_nom_site", S),
    ("nom_expl", S), ("lieu_defaut_hta", S), ("puissance_coupee", D),
    ("duree_manoeuvres_travaux_mn", D), ("energie_non_dist", D), ("nature", S), ("imputation", S),
    ("resp_end", S), ("niveau_tension", S))

SIGNAL_CODES = _schema(("code_signal", I), ("description", S))
CAUSE_CODES = _schema(("code_cause", I), ("description", S))
ORIGIN_CODES = _schema(("code_origine_bcc", I), ("description", S))

TMC_OBJECTIVES = _schema(("ligne", I), ("debut_mois", DT), ("objectif_tmc", D))

ORG_STRUCTURES = _schema(("IMPUTATION", S), ("GROUPEMENT", S), ("SEGMENT", S), ("LIBELLE", S))

FAULT_RECORDS = _schema(
    ("fault_id", T.LongType()), ("nom_abrege_d", S), ("poste_nom_site", S), ("nom_expl", S),
    ("date_heure_debut", TS), ("date_heure_fin", TS), ("puissance_coupee", D), ("cause", I))

# Whole spreadsheet files, as they lie in their folder.
WORKBOOKS = _schema(("file_name", S), ("content", T.BinaryType()))

SOURCES: dict[str, T.StructType] = {
    "feeder_readings": FEEDER_READINGS,
    "energy_history": ENERGY_HISTORY,
    "incidents": INCIDENTS,
    "manoeuvres": MANOEUVRES,
    "signal_codes": SIGNAL_CODES,
    "cause_codes": CAUSE_CODES,
    "origin_codes": ORIGIN_CODES,
    "tmc_objectives": TMC_OBJECTIVES,
    "org_structures": ORG_STRUCTURES,
    "fault_records": FAULT_RECORDS,
    "workbooks": WORKBOOKS,
}

# Published column names of the fact table, keyed by the snake_case name used
# inside the jobs, in published order.  Names with spaces and parentheses are
# the ones report users query today.
FACT_COLUMNS: dict[str, str] = {
    "date_heure_debut": "date_heure_debut",
    "duree": "duree",
    "imputation": "imputation",
    "poste": "poste",
    "ouvrage": "ouvrage",
    "end_mwh": "end (mwh)",
    "end_mwh_2": "end_mwh_2",
    "respo": "respo",
    "puissance_coupee": "puissance_coupee",
    "cause_incident": "cause incident",
    "signalisation": "signalisation",
    "date": "date",
    "heure": "heure",
    "typologie": "typologie",
    "nature_manoeuvre": "nature manoeuvre",
    "annee": "annee",
    "debut_semaine": "debut semaine",
    "debut_mois": "debut mois",
    "annee_mois": "annee-mois",
    "mois": "mois",
    "mois_mmm": "mois MMM",
    "num_mois": "NUM mois",
    "mois_mmm_aa": "mois MMM-AA",
    "numsem_iso": "NUMSEM ISO",
    "annee_iso": "annee ISO",
    "rg_semaine": "RG semaine",
    "semaine": "semaine",
    "yearstart": "yearstart",
    "yearstartday": "yearstartday",
    "semaine_full": "semaine FULL",
    "cumul_obj_tmc": "cumul obj tmc",
    "obj_tmc": "obj tmc",
    "energie": "energie",
    "energie_Cumul": "energie_Cumul",
    "PmoyJ": "PmoyJ",
    "PmoyH": "PmoyH",
    "PmoyM": "PmoyM",
    "PmoyA": "PmoyA",
    "energie_liv_gwh": "energie Liv (GWh)",
    "energie_cum_liv_gwh": "energie cum Liv (GWh)",
    "tmc_hh_pmoyh": "TMC hh (PmoyH)",
    "tmc_hh_pmoyj": "TMC hh (PmoyJ)",
    "tmc_jj_pmoyh": "TMC jj (PmoyH)",
    "tmc_mm_pmoyh": "TMC mm (PmoyH)",
    "tmc_mm_pmoyj": "TMC mm (PmoyJ)",
    "groupement": "groupement",
    "segment": "segment",
}
