"""Physical plans: filters reach the scan, dimensions broadcast, no Python in the hot path."""

from __future__ import annotations

import re

from tests.conftest import sf_dir
from voltmetrics.plans import common, energy, events, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_cutoff_is_pushed_to_the_scan(spark):
    plan = _plan(common.incident_extract(common.sources(spark, sf_dir("sf0.01"))))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date_heure_debut", plan)


def test_code_tables_are_broadcast(spark):
    plan = _plan(common.incident_extract(common.sources(spark, sf_dir("sf0.01"))))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_readings_are_scanned_once_for_monthly_power(spark):
    df = energy.monthly_power(spark, sf_dir("sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = re.findall(r"FileScan parquet [^\n]*feeder_readings", plan)
    assert len(scans) == 1


def test_reports_scan_each_event_table_once(spark):
    for query in (reports.feeder_reliability_year, events.events_with_segments, reports.approx_outage_duration_quantiles):
        plan = _plan(query(spark, sf_dir("sf0.01")))
        assert len(re.findall(r"FileScan parquet [^\n]*incidents", plan)) == 1
        assert len(re.findall(r"FileScan parquet [^\n]*manoeuvres", plan)) == 1
    plan = _plan(energy.month_total_per_reading(spark, sf_dir("sf0.01")))
    assert len(re.findall(r"FileScan parquet [^\n]*feeder_readings", plan)) <= 2  # rows and month totals


def test_quality_reports_scan_the_incidents_once(spark):
    for query in (reports.unknown_code_report, reports.duplicate_event_report):
        plan = _plan(query(spark, sf_dir("sf0.01")))
        assert len(re.findall(r"FileScan parquet [^\n]*incidents", plan)) == 1


def test_no_python_evaluation_in_headline_plans(spark):
    for q in (events.outage_fact, energy.monthly_power, reports.outage_islands_per_feeder):
        plan = _plan(q(spark, sf_dir("sf0.01")))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
