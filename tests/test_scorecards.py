"""Scorecards and overlaps against DuckDB statements, and a day worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, sf_dir
from voltmetrics import schemas
from voltmetrics.operators import overlaps
from voltmetrics.plans import scorecards

CASES = [
    (scorecards.segment_outage_time_vs_objective, scorecards.SEGMENT_OUTAGE_TIME_VS_OBJECTIVE_SQL),
    (scorecards.feeder_own_outage_time, scorecards.FEEDER_OWN_OUTAGE_TIME_SQL),
    (scorecards.interrupted_load_peaks, scorecards.INTERRUPTED_LOAD_PEAKS_SQL),
    (scorecards.incidents_during_works, scorecards.INCIDENTS_DURING_WORKS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, duck_sf001, query, sql):
    assert_same_rows(query(spark, sf_dir("sf0.01")), duck_sf001, sql)


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def _outage(start, end, load, feeder="F"):
    return {"nom_abrege_d": "DR", "nom_expl": feeder, "date_heure_debut": start, "date_heure_fin": end,
            "puissance_coupee": load}


def _at(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def test_peaks_across_midnight_with_touching_and_repeated_outages(spark):
    incidents = _rows(spark, schemas.INCIDENTS, _outage(_at(1, 22), _at(2, 2), 10.0), _outage(_at(1, 22), _at(2, 2), 10.0),
                      _outage(_at(1, 23), None, 99.0))
    works = _rows(spark, schemas.MANOEUVRES, _outage(_at(2, 2), _at(2, 3), 10.0), _outage(_at(2, 5), _at(2, 5), 50.0))
    found = overlaps.interrupted_load_peaks(incidents, works).sort("day").collect()
    assert [tuple(r) for r in found] == [("DR", dt.date(2024, 3, 1), 10.0, _at(1, 22), 1),
                                         ("DR", dt.date(2024, 3, 2), 10.0, _at(2, 0), 2)]


def test_works_end_before_an_incident_that_begins_at_their_end(spark):
    works = _rows(spark, schemas.MANOEUVRES, _outage(_at(1, 8), _at(1, 12), None), _outage(_at(1, 9), _at(1, 10, 30), None))
    incidents = _rows(spark, schemas.INCIDENTS, _outage(_at(1, 9), None, 1.0, " F\t"), _outage(_at(1, 10, 30), None, 2.0),
                      _outage(_at(1, 12), None, 3.0), _outage(_at(1, 9), None, 4.0, "f"))
    found = overlaps.incidents_during_works(incidents, works).sort("date_heure_debut").collect()
    assert [(r.puissance_coupee, r.works_open, r.works_start) for r in found] == [(1.0, 2, _at(1, 9)), (2.0, 1, _at(1, 8))]


def test_works_of_any_length_are_open_until_they_end(spark):
    ends = [_at(1, 9), _at(3, 8), dt.datetime(2024, 5, 1), dt.datetime(2024, 7, 1), dt.datetime(9999, 12, 31)]
    works = _rows(spark, schemas.MANOEUVRES, *[_outage(_at(1, 8), end, None) for end in ends])
    starts = [_at(1, 8, 30), _at(1, 9), _at(3, 7, 59), _at(3, 8), dt.datetime(2024, 4, 30, 23), dt.datetime(2024, 5, 1),
              dt.datetime(2024, 6, 30), dt.datetime(2024, 7, 1), dt.datetime(2030, 1, 1)]
    found = overlaps.incidents_during_works(_rows(spark, schemas.INCIDENTS, *[_outage(at, None, 1.0) for at in starts]), works)
    assert [r.works_open for r in found.sort("date_heure_debut").collect()] == [5, 4, 4, 3, 3, 2, 2, 1, 1]
