"""Report queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, sf_dir
from voltmetrics.plans import reports

CASES = [
    (reports.feeder_monthly_energy, reports.FEEDER_MONTHLY_ENERGY_SQL),
    (reports.energy_by_directorate_month, reports.ENERGY_BY_DIRECTORATE_MONTH_SQL),
    (reports.feeder_reliability_year, reports.FEEDER_RELIABILITY_YEAR_SQL),
    (reports.top_feeders_by_unserved_energy, reports.TOP_FEEDERS_BY_UNSERVED_ENERGY_SQL),
    (reports.unserved_energy_source_vs_computed, reports.UNSERVED_ENERGY_SOURCE_VS_COMPUTED_SQL),
    (reports.rolling_forecast_backtest, reports.ROLLING_FORECAST_BACKTEST_SQL),
    (reports.readings_quality_report, reports.READINGS_QUALITY_REPORT_SQL),
    (reports.history_live_overlap, reports.HISTORY_LIVE_OVERLAP_SQL),
    (reports.duplicate_event_report, reports.DUPLICATE_EVENT_REPORT_SQL),
    (reports.unknown_code_report, reports.UNKNOWN_CODE_REPORT_SQL),
    (reports.unmatched_imputation_report, reports.UNMATCHED_IMPUTATION_REPORT_SQL),
    (reports.feeder_reading_gaps, reports.FEEDER_READING_GAPS_SQL),
    (reports.late_readings_report, reports.LATE_READINGS_REPORT_SQL),
    (reports.misdated_history_rows, reports.MISDATED_HISTORY_ROWS_SQL),
    (reports.event_rejects_rows, reports.EVENT_REJECTS_SQL),
    (reports.outage_islands_per_feeder, reports.OUTAGE_ISLANDS_PER_FEEDER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, duck_sf001, query, sql):
    assert_same_rows(query(spark, sf_dir("sf0.01")), duck_sf001, sql)
