"""Small hand-built inputs with values worked out by hand from the formulas."""

from __future__ import annotations

import datetime as dt

import pytest

from voltmetrics.operators import energy, events, indicators

D = dt.date


def _monthly(spark, rows):
    df = spark.createDataFrame(rows, "date_mois date, energie double, depart string, "
                                     "poste_source string, annee int")
    return energy.monthly_energy(df)


SERIES = [(D(2024, 11, 1), 672000.0, "A", "P", 2024), (D(2024, 12, 1), 744000.0, "A", "P", 2024),
          (D(2025, 1, 1), 1344000.0, "A", "P", 2025), (D(2025, 2, 1), 100.0, "A", "P", 2025)]


def _power(spark, as_of):
    out = energy.monthly_power(_monthly(spark, SERIES), as_of).orderBy("month").collect()
    return [(r.annee, r.mois, r.energie, r.nombre_heures, r.energie_Cumul, r.NBH_Cumul,
             round(r.PmoyJ, 6), round(r.PmoyH, 6), round(r.PmoyM, 6), round(r.PmoyA, 6)) for r in out]


def test_power_after_grace_day(spark):
    assert _power(spark, D(2025, 2, 5)) == [
        (2024, 11, 672000.0, 720, 672000.0, 720, 0.903226, 1.0, 0.933333, 0.933333),
        (2024, 12, 744000.0, 744, 1416000.0, 1464, 1.0, 1.107143, 1.0, 0.967213),
        (2025, 1, 1344000.0, 744, 1344000.0, 744, 1.806452, 2.0, 1.806452, 1.806452),
        (2025, 2, 1344000.0, 672, 2688000.0, 1416, 1.806452, 2.0, 1.806452, 1.898305),
        (2025, 3, 1344000.0, 744, 4032000.0, 2160, 1.806452, 2.0, 1.806452, 1.866667)]


def test_power_before_grace_day_trims_previous_month(spark):
    rows = _power(spark, D(2025, 2, 4))
    assert rows[2:] == [(2025, 1, 744000.0, 744, 744000.0, 744, 1.0, 1.107143, 1.0, 1.0),
                        (2025, 2, 744000.0, 672, 1488000.0, 1416, 1.0, 1.107143, 1.0, 1.050847)]


def test_future_month_disables_trimming(spark):
    rows = _power(spark, D(2025, 1, 20))
    assert [(r[0], r[1], r[2]) for r in rows[-2:]] == [(2025, 3, 100.0), (2025, 4, 100.0)]


def test_month_with_null_reading_gets_one_row_and_all_null_month_zero(spark):
    rows = [(D(2025, 1, 1), 10.0, "A", "P", 2025), (D(2025, 1, 1), None, "A", "P", 2025),
            (D(2025, 2, 1), None, "A", "P", 2025)]
    out = {(r.annee, r.mois): (r.energie, r.nombre_heures) for r in _monthly(spark, rows).collect()}
    assert out == {(2025, 1): (10.0, 744), (2025, 2): (0.0, 0)}


def test_empty_series_gives_no_power_rows(spark):
    empty = _monthly(spark, [])
    assert energy.monthly_power(empty, D(2025, 9, 12)).count() == 0


def _incident(spark, rows):
    schema = ("dr string, poste_source string, date_heure_debut timestamp_ntz, "
              "date_heure_fin timestamp_ntz, ouvrage string, imputation string, "
              "puissance_coupee double, duree_incident bigint, end_mwh double, signalisation string, "
              "lieu_defaut_hta string, reen_mode string, respo string, origine string, cause string")
    return spark.createDataFrame(rows, schema)


T0 = dt.datetime(2025, 1, 10, 10, 0, 0)


@pytest.mark.parametrize("seconds,load,duree,end,end2", [
    (1800, 4000.0, 30.0, 2000.0, 2000.0),
    (180, 4000.0, 3.0, 200.0, 0.0),
    (200, 3600.0, 3.0, 200.0, 200.0),
    (None, 4000.0, None, 0.0, 0.0),
    (-1800, 4000.0, -30.0, -2000.0, 0.0),
    (1800, None, 30.0, None, None),
    (60, None, 1.0, None, 0.0),
])
def test_incident_costing(spark, seconds, load, duree, end, end2):
    fin = None if seconds is None else T0 + dt.timedelta(seconds=seconds)
    whole = None if seconds is None else int(seconds / 60)
    df = _incident(spark, [("DR", "PS", T0, fin, "D1", " U1\t", load, whole, 1.0, "s", "l", "r",
                            "x", "o", "c")])
    r = events.incident_events(df).collect()[0]
    assert (r.duree, r.end_mwh, r.end_mwh_2, r.imputation) == (duree, end, end2, "U1")


def test_manoeuvre_duration_is_fractional_and_open_end_is_zero(spark):
    cols = ("date_heure_debut timestamp_ntz, date_heure_fin timestamp_ntz, nom_abrege_d string, "
            "poste_nom_site string, nom_expl string, lieu_defaut_hta string, puissance_coupee double, "
            "duree_manoeuvres_travaux_mn double, energie_non_dist double, nature string, "
            "imputation string, resp_end string, niveau_tension string")
    rows = [(T0, T0 + dt.timedelta(seconds=200), "DR", "PS", "D", "L", 3600.0, 9.0, 1.0, " w ", "U",
             "R", "HTA"),
            (T0, None, "DR", "PS", "D", "L", 4000.0, 9.0, 1.0, " w ", "U", "R", "HTA"),
            (T0, None, "DR", "PS", "D", "L", 4000.0, 9.0, 1.0, " w ", "U", None, "HTA")]
    out = sorted(events.manoeuvre_events(spark.createDataFrame(rows, cols)).collect(),
                 key=lambda r: r.duree)
    assert [(round(r.duree, 6), r.end_mwh_2) for r in out] == [(0.0, 0.0), (3.333333, 200.0)]


def test_time_of_day_truncates_fractional_seconds(spark):
    start = dt.datetime(2025, 1, 10, 10, 0, 50, 500000)
    df = _incident(spark, [("DR", "PS", start, start, "D1", "U", 1.0, 0, 0.0, "s", "l", "r", "x", "o", "c")])
    assert events.incident_events(df).collect()[0].heure == dt.datetime(1900, 1, 1, 10, 0, 50)


def test_calendar_columns(spark):
    dates = [D(2020, 1, 1), D(2021, 1, 1), D(2023, 1, 1), D(2024, 2, 29), D(2024, 12, 30)]
    inc = spark.createDataFrame(
        [(dt.datetime(d.year, d.month, d.day, 8), 1.0, "U", "P", "O", 0.0, 0.0, "r", 1.0, "c", "s", d,
          None, "incident") for d in dates],
        "date_heure_debut timestamp_ntz, duree double, imputation string, poste string, ouvrage string, "
        "end_mwh double, end_mwh_2 double, respo string, puissance_coupee double, cause_incident string, "
        "signalisation string, date date, heure timestamp_ntz, typologie string")
    man = (inc.limit(0).drop("respo", "cause_incident", "signalisation")
           .selectExpr("*", "CAST(NULL AS STRING) AS nature_manoeuvre"))
    out = events.outage_events(inc, man).orderBy("date").collect()
    assert [(r.debut_semaine, r.semaine_full, r.mois_mmm_aa, r.yearstartday, r.rg_semaine) for r in out] == [
        (D(2019, 12, 30), "2020 - S 01", "Jan-20", 3, 1),
        (D(2020, 12, 28), "2021 - S 53", "Jan-21", 5, 53),
        (D(2022, 12, 26), "2023 - S 52", "Jan-23", 7, 157),
        (D(2024, 2, 26), "2024 - S 09", "Feb-24", 1, 218),
        (D(2024, 12, 30), "2024 - S 01", "Dec-24", 1, 262)]


def test_objectives_follow_sheet_order_and_round_half_even(spark):
    rows = [(2, D(2024, 12, 1), 4.5), (3, D(2025, 1, 1), 2.5), (4, D(2025, 2, 1), None),
            (5, D(2025, 3, 1), 1.0), (6, D(2025, 4, 1), 1.0)]
    obj = indicators.objectives(spark.createDataFrame(rows, "ligne int, debut_mois date, objectif_tmc double"))
    ev = spark.createDataFrame([(d,) for _, d, _ in rows], "debut_mois date")
    out = indicators.join_objectives(ev, obj).orderBy("debut_mois").collect()
    assert [(r.cumul_obj_tmc, r.obj_tmc) for r in out] == [
        (4.5, 4.0), (2.5, 2.0), (None, None), (3.5, 4.0), (4.5, 4.0)]


def test_structures_strip_tab_and_no_break_space_and_keep_two_segments(spark):
    # Made-up organisation rows for the test.
    org = spark.createDataFrame(
        [("U1\t", "G", "S1", "x"), ("\xa0U1", "G", "S1", "x"), ("U1", "G", "S2", "x"), ("u1", "G", None, "x")],
        "IMPUTATION string, GROUPEMENT string, SEGMENT string, LIBELLE string")
    st = indicators.structures_clean(org)
    assert st.count() == 3
    ev = spark.createDataFrame([("U1", 1.0)], "imputation string, end_mwh_2 double")
    assert sorted(r.segment for r in indicators.join_structures(ev, st).collect()) == ["S1", "S2"]
