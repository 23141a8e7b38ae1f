"""Energy queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, sf_dir
from voltmetrics.plans import energy

CASES = [
    (energy.live_readings_extract, energy.LIVE_READINGS_EXTRACT_SQL),
    (energy.history_clean, energy.HISTORY_CLEAN_SQL),
    (energy.energy_readings, energy.ENERGY_READINGS_SQL),
    (energy.monthly_energy, energy.MONTHLY_ENERGY_SQL),
    (energy.trim_open_months, energy.TRIM_OPEN_MONTHS_SQL),
    (energy.ytd_energy_hours, energy.YTD_ENERGY_HOURS_SQL),
    (energy.monthly_power, energy.MONTHLY_POWER_SQL),
    (energy.carry_forward_forecast, energy.CARRY_FORWARD_FORECAST_SQL),
    (energy.latest_months, energy.LATEST_MONTHS_SQL),
    (energy.month_total_per_reading, energy.MONTH_TOTAL_PER_READING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, duck_sf001, query, sql):
    assert_same_rows(query(spark, sf_dir("sf0.01")), duck_sf001, sql)
