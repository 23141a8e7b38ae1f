"""Analyses against DuckDB statements and plain versions, and their edge cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, sf_dir
from voltmetrics import schemas
from voltmetrics.operators import asof, charge_units, energy_forecast, energy_shifts, fault_patterns, major_days, \
    unusual_months
from voltmetrics.plans import analyses

CASES = [
    (analyses.incident_load_estimate, analyses.INCIDENT_LOAD_ESTIMATE_SQL),
    (analyses.segment_time_to_next_fault, analyses.SEGMENT_TIME_TO_NEXT_FAULT_SQL),
    (analyses.feeders_failing_together, analyses.FEEDERS_FAILING_TOGETHER_SQL),
    (analyses.imputation_suggestions, analyses.IMPUTATION_SUGGESTIONS_SQL),
    (analyses.reliability_without_major_days, analyses.RELIABILITY_WITHOUT_MAJOR_DAYS_SQL),
    (analyses.feeder_unusual_months, analyses.FEEDER_UNUSUAL_MONTHS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, duck_sf001, query, sql):
    assert_same_rows(query(spark, sf_dir("sf0.01")), duck_sf001, sql)


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def _at(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def _incident(start, feeder="F", substation="P", **more):
    return {"nom_expl": feeder, "poste_nom_site": substation, "date_heure_debut": start, **more}


def test_load_comes_from_the_reading_strictly_before(spark):
    def reading(at, energy, entered=1):
        return {"libelle_depart": " F\t", "date_releve": at, "energie_livree": energy, "date_saisie": _at(entered)}

    readings = _rows(spark, schemas.FEEDER_READINGS, reading(_at(1), 10.0), reading(_at(3), 96.0), reading(_at(3), 96.0),
                     reading(_at(3), 48.0), reading(_at(9), None), reading(_at(9), float("nan")))
    incidents = _rows(spark, schemas.INCIDENTS, *[_incident(at) for at in (_at(1), _at(2), _at(3), _at(20), None)],
                      _incident(_at(20)), _incident(_at(20), "f"))
    found = asof.incident_load_estimate(incidents, readings).sort("date_heure_debut", "nom_expl").collect()
    assert [(r.reading_at, r.mean_kw) for r in found] == [
        (None, None), (_at(1), None), (_at(1), None), (_at(3), 3.0), (None, None)]


def test_time_to_next_fault_counts_open_cases_and_shared_units(spark):
    events = spark.createDataFrame(
        [("F", _at(1), "U"), ("F ", _at(1), "U"), ("F", _at(3, 12), "V"), ("G", _at(1), "V"), ("F", _at(30), "U")],
        "ouvrage string, date_heure_debut timestamp_ntz, imputation string")
    units = spark.createDataFrame([("U", "a"), ("U", "b"), ("V", "a"), ("V", None), (None, "a")], "imputation string, segment string")
    found = fault_patterns.time_to_next_fault(events, units, _at(20)).sort("segment", "days").collect()
    # F fails again after two whole days; its second case and that of G are open at the end.
    assert [tuple(r) for r in found] == [("a", 2, 3, 1, pytest.approx(2 / 3)), ("b", 2, 1, 1, 0.0)]


def test_feeders_fail_together_over_midnight_and_in_chains(spark):
    days = [1, 5]
    starts = [(f, _at(d, 22) + dt.timedelta(minutes=60 * i)) for d in days for i, f in enumerate("DCBA")]
    lone = [("X", _at(1, 22)), ("X", _at(1, 22, 30)), ("Y", _at(9)), ("Z", _at(9))]
    incidents = _rows(spark, schemas.INCIDENTS, *[_incident(at, f) for f, at in starts + lone],
                      _incident(_at(1, 22), "A", "Q"), _incident(_at(5, 22), "D", "Q"))
    found = fault_patterns.feeders_failing_together(incidents).sort("feeder").collect()
    # B fails with C before midnight and with A after it.
    assert [tuple(r)[1:] for r in found] == [("A", "A", 1, 2), ("B", "A", 2, 4), ("C", "A", 2, 2), ("D", "A", 1, 2)]


def test_suggestions_equal_comparing_all_units(spark):
    rng = np.random.default_rng(4)
    texts = sorted({"".join(rng.choice(list("AbC-1"), rng.integers(0, 9))) for _ in range(300)} | {"é" * 40, "é" * 42, "X" * 3000})
    unknown, known = texts[::2], texts[1::2]
    events = spark.createDataFrame([(u, 1.0) for u in [*unknown, known[0], None]], "imputation string, end_mwh_2 double")
    structures = spark.createDataFrame([(k, "s") for k in known] + [(unknown[3], None), (None, "s")], "imputation string, segment string")

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    expected = set()
    for u in unknown[:3] + unknown[4:]:
        near = {k: edits(u.lower(), k.lower()) for k in known if abs(len(k) - len(u)) <= 2}
        least = min(near.values(), default=9)
        expected |= {(u, k, n) for k, n in near.items() if n == least <= 2}
    found = charge_units.imputation_suggestions(events, structures).collect()
    assert {(r.imputation, r.suggestion, r.edits) for r in found} == expected and len(found) == len(expected)


def test_major_days_need_two_days_in_the_years_before(spark):
    outages = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1), 1.0), (dt.datetime(2020, 1, 1), None), (dt.datetime(2021, 1, 1), 1.0),
         (dt.datetime(2021, 1, 2), 0.0), (dt.datetime(2022, 1, 1), 1.0), (dt.datetime(2022, 1, 2), 1.5)],
        "date_heure_debut timestamp_ntz, tmc_minutes double")
    found = major_days.reliability_by_year(major_days.daily_minutes(outages)).sort("annee").collect()
    assert [tuple(r) for r in found] == [(2020, None, 0, 1.0, 1.0), (2021, None, 0, 1.0, 1.0), (2022, 1.0, 1, 2.5, 1.0)]


def _cheapest(values):
    """Every way to cut the series, by the definition."""
    n = len(values)
    penalty = 3 * float(np.median(np.abs(np.diff(values)))) ** 2 * np.log(n) if n > 1 else 0
    ways = [(0, *cut) for k in range(n) for cut in itertools.combinations(range(1, n), k)]

    def cost(way):
        return sum(float(((values[a:b] - values[a:b].mean()) ** 2).sum()) for a, b in zip(way, [*way[1:], n])) \
            + penalty * (len(way) - 1)

    return list(min(ways, key=lambda way: (round(cost(way), 12), len(way), way)))


@pytest.mark.parametrize("values", [
    [5.0], [1.0, 1.0, 1.0, 1.0], [1.0, 1.0, 1.0, 4.0, 4.0, 4.0, 4.0], [1.0, 2.0, 1.0, 2.0, 1.0], [0.1] * 5 + [0.3] * 4,
    *np.random.default_rng(5).normal(0, 1, (12, 10)).tolist(), *(np.random.default_rng(6).integers(0, 3, (20, 9)) / 7).tolist()])
def test_spans_cut_at_the_least_cost(values):
    assert energy_shifts.span_starts(np.array(values)) == _cheapest(np.array(values))


def test_a_planted_shift_is_found_and_open_months_are_left_out(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 13)]
    rng = np.random.default_rng(7)
    rows = [("A", m, (0.1 if i < 7 else 0.2) + rng.normal(0, 0.002)) for i, m in enumerate(months) if i != 3]
    rows += [("B", months[0], None), ("B", months[1], 0.0), ("B", months[11], 0.5)]
    shares = spark.createDataFrame(rows, "depart string, month date, share double")
    found = energy_shifts.feeder_energy_shifts(shares, dt.date(2024, 12, 20)).sort("depart", "first_month").collect()
    assert [(r.depart, r.first_month, r.last_month, r.months) for r in found] == [
        ("A", months[0], months[6], 6), ("A", months[7], months[10], 4), ("B", months[1], months[1], 1)]
    assert found[0].change is None and found[1].change == pytest.approx(1.0, abs=0.1)


def test_planted_unusual_months_are_found_in_growing_seasonal_series(spark):
    months = [dt.date(year, m, 1) for year in range(2019, 2025) for m in range(1, 13)]
    rng, planted, gaps, feeders = np.random.default_rng(8), {5: 1.5, 30: 0.6, 71: 1.4}, {12, 13, 40}, range(30)
    usual = [1000 * 1.01 ** i * (1 + 0.3 * np.sin(m.month / 2)) for i, m in enumerate(months)]
    rows = [(f"F{k}", m, 0.0 if i == 50 else float(usual[i] * planted.get(i, 1) * np.exp(rng.normal(0, 0.02))))
            for k in feeders for i, m in enumerate(months) if i not in gaps]
    rows += [("F0", dt.date(2025, 1, 1), 1.0), ("short", months[0], 5.0), ("short", months[1], None)]
    monthly = spark.createDataFrame(rows, "depart string, month date, energie double")
    found = {(r.depart, r.month): r for r in unusual_months.feeder_unusual_months(monthly, dt.date(2025, 1, 20)).collect()}
    assert len(found) == len(rows) - 1  # January 2025 is still open
    unusual = {key for key, r in found.items() if r.unusual}
    truly = {(f"F{k}", months[i]) for k in feeders for i in planted}
    assert truly <= unusual and len(unusual - truly) < 0.01 * len(rows)
    gap = found["F1", months[50]]
    assert gap.unusual is None and gap.expected == pytest.approx(usual[50], rel=0.1)
    assert found["short", months[0]].expected is None and found["short", months[0]].unusual is None


def test_forecasts_add_up_and_beat_repeating_the_last_month(spark):
    rows = analyses.energy_forecast_by_feeder(spark, sf_dir("sf0.1")).collect()
    grid = {r.month: r for r in rows if r.level == "grid"}
    assert len(grid) == 8 and [r.energie is None for r in sorted(grid.values(), key=lambda r: r.month)] == [False] * 6 + [True] * 2
    for level in ("feeder", "substation"):
        own = [r for r in rows if r.level == level]
        for month, total in grid.items():
            assert sum(r.forecast for r in own if r.month == month) == pytest.approx(total.forecast, rel=1e-9)
    months = sorted(month for month, r in grid.items() if r.energie is not None)
    for level in ("feeder", "substation", "grid"):
        tested = [r for r in rows if r.level == level and r.month in months]
        # Even against the month just before, which these forecasts didn't use.
        actual = {(r.substation, r.feeder, r.month): r.energie for r in tested}
        later = [(key, value) for key, value in actual.items() if key[2] != months[0]]
        repeat = sum(abs(value - actual[(*key[:2], months[months.index(key[2]) - 1])]) for key, value in later)
        assert sum(abs(r.forecast - r.energie) for r in tested if r.month != months[0]) <= repeat


def test_forecast_of_short_series(spark):
    rows = spark.createDataFrame([("P", "F", dt.date(2024, 1, 15), 31.0), ("P", "F", dt.date(2024, 2, 1), None)],
                                 "poste_source string, depart string, date_mois date, energie double")
    monthly = rows.groupBy(F.trunc("date_mois", "month").alias("month")).agg(F.coalesce(F.sum("energie"), F.lit(0.0)).alias("energie"))
    found = energy_forecast.forecast_by_feeder(rows.where("energie > 0"), monthly.where("energie > 0"), dt.date(2024, 2, 20))
    assert {(r.level, r.month, r.forecast) for r in found.collect()} == {
        (level, month, days) for level in ("feeder", "substation", "grid")
        for month, days in ((dt.date(2024, 2, 1), 29.0), (dt.date(2024, 3, 1), 31.0))}
    assert energy_forecast.forecast_by_feeder(rows.limit(0), monthly.limit(0), dt.date(2024, 2, 20)).collect() == []
