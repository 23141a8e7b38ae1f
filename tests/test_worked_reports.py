"""Report queries on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from voltmetrics import schemas
from voltmetrics.operators import reports


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def _incident(unit, signal=1, cause=1, origin=1, year=2024):
    return {"date_heure_debut": dt.datetime(year, 3, 5), "imputation": unit, "signalisation": signal,
            "cause": cause, "code_origine_bcc": origin}


def test_repeats_before_and_after_stripping(spark):
    incidents = _rows(spark, schemas.INCIDENTS, *[_incident("A")] * 3, _incident(" A"), _incident(None), _incident(None),
                      {"imputation": "A"})
    found = reports.duplicate_event_report(incidents, _rows(spark, schemas.MANOEUVRES)).collect()
    assert sorted(map(tuple, found), key=str) == [("incident", None, 1, 1, 1), ("incident", dt.date(2024, 3, 1), 6, 3, 2)]


def test_unknown_and_missing_codes(spark):
    incidents = _rows(spark, schemas.INCIDENTS, _incident("A"), _incident("A", signal=9, year=2019), _incident("A", signal=9),
                      _incident("A", cause=None))
    tables = [spark.createDataFrame([(1, "known")], schema)
              for schema in (schemas.SIGNAL_CODES, schemas.CAUSE_CODES, schemas.ORIGIN_CODES)]
    found = reports.unknown_code_report(incidents, *tables).collect()
    assert sorted(map(tuple, found)) == [("cause", None, 1, 1), ("signalisation", 9, 2, 1)]


def test_directorate_counts_feeders_by_stripped_name(spark):
    def reading(feeder, site, energy, year=2025):
        return {"libelle_direction": "D", "libelle_depart": feeder, "libelle_ouvrage": site,
                "date_releve": dt.datetime(year, 2, 3), "energie_livree": energy}

    readings = _rows(spark, schemas.FEEDER_READINGS, reading("F", "S", 1.0), reading(" F", "T", float("nan")),
                     reading("G", "S", None), reading("F", "S", 1.0), reading("H", "U", 5.0, 2024))
    found = reports.energy_by_directorate_month(readings).collect()
    assert list(map(tuple, found)) == [("D", dt.date(2025, 2, 1), 2.0, 4, 2, 2)]
