"""Event queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, sf_dir
from voltmetrics.plans import events

CASES = [
    (events.dedup_events, events.DEDUP_EVENTS_SQL),
    (events.decode_codes, events.DECODE_CODES_SQL),
    (events.incident_extract, events.INCIDENT_EXTRACT_SQL),
    (events.manoeuvre_extract, events.MANOEUVRE_EXTRACT_SQL),
    (events.event_durations, events.EVENT_DURATIONS_SQL),
    (events.unserved_energy, events.UNSERVED_ENERGY_SQL),
    (events.incident_events, events.INCIDENT_EVENTS_SQL),
    (events.manoeuvre_events, events.MANOEUVRE_EVENTS_SQL),
    (events.outage_events, events.OUTAGE_EVENTS_SQL),
    (events.objectives, events.OBJECTIVES_SQL),
    (events.structures_clean, events.STRUCTURES_CLEAN_SQL),
    (events.events_with_segments, events.EVENTS_WITH_SEGMENTS_SQL),
    (events.event_outage_minutes, events.EVENT_OUTAGE_MINUTES_SQL),
    (events.outage_fact, events.OUTAGE_FACT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, duck_sf001, query, sql):
    assert_same_rows(query(spark, sf_dir("sf0.01")), duck_sf001, sql)
