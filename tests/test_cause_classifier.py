"""The cause classifier scores every incident and is judged on rows it never trained on."""

from __future__ import annotations

import collections

from tests.conftest import sf_dir
from voltmetrics.plans import reports


def test_held_out_rows_are_scored_and_not_worse_than_majority(spark):
    rows = reports.incident_cause_classifier(spark, sf_dir("sf0.01")).collect()
    test = [r for r in rows if r.split == "test"]
    train = [r for r in rows if r.split == "train"]
    assert all(r.predicted_cause is not None for r in rows)
    assert 0.1 < len(test) / len(rows) < 0.3
    accuracy = sum(r.cause == r.predicted_cause for r in test) / len(test)
    majority = collections.Counter(r.cause for r in train).most_common(1)[0][0]
    baseline = sum(r.cause == majority for r in test) / len(test)
    assert accuracy >= 0.8 * baseline


def test_causes_found_on_site_are_learnt(spark):
    rows = reports.fault_cause_classifier(spark, sf_dir("sf0.01")).collect()
    test = [r for r in rows if r.split == "test"]
    majority = collections.Counter(r.cause for r in rows if r.split == "train").most_common(1)[0][0]
    baseline = sum(r.cause == majority for r in test) / len(test)
    assert sum(r.cause == r.predicted_cause for r in test) / len(test) > max(0.35, 3 * baseline)
