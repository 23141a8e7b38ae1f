"""The learned forecast covers the months to come and is scored on held-out months it never saw in training."""

from __future__ import annotations

import datetime as dt

from tests.conftest import sf_dir
from voltmetrics.plans import reports


def test_held_out_error_is_small_and_not_worse_than_carry_forward(spark):
    rows = reports.energy_forecast_model(spark, sf_dir("sf0.01")).collect()
    test = [r for r in rows if r.split == "test"]
    assert len(test) == 6
    model = sum(r.ape for r in test) / len(test)
    naive = sum(r.carry_forward_ape for r in test) / len(test)
    assert model < 0.10
    assert model <= naive
    ahead = sorted((r for r in rows if r.split == "forecast"), key=lambda r: r.month)
    assert [r.month for r in ahead] == [dt.date(2025, 9, 1), dt.date(2025, 10, 1)]
    latest = max(test, key=lambda r: r.month).actual
    assert all(r.actual is None and 0.7 * latest < r.predicted < 1.3 * latest for r in ahead)
    assert all(abs(r.carry_forward - latest) < 1e-6 * latest for r in ahead)
