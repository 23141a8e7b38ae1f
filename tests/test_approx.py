"""Approximate aggregates stay inside their stated error against exact answers."""

from __future__ import annotations

import math

from tests.conftest import duck_for, sf_dir
from voltmetrics.plans import common, reports


def test_distinct_feeders_within_five_percent(spark):
    con = duck_for(sf_dir("sf0.01"))
    exact = dict(con.execute(f"""SELECT date_mois, count(DISTINCT {common.sql_strip('depart')})
        FROM ({common.LIVE_READINGS_SQL}) l GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in reports.approx_distinct_feeders_month(spark, sf_dir("sf0.01")).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_duration_quantiles_within_rank_window(spark):
    con = duck_for(sf_dir("sf0.01"))
    rows = con.execute(f"""SELECT typologie, annee, list(duree ORDER BY duree)
        FROM ({common.OUTAGE_EVENTS_SQL}) e WHERE duree IS NOT NULL GROUP BY 1, 2""").fetchall()
    exact = {(t, y): v for t, y, v in rows}
    got = reports.approx_outage_duration_quantiles(spark, sf_dir("sf0.01")).collect()
    assert {(r.typologie, r.annee) for r in got} == set(exact)
    for r in got:
        values = exact[(r.typologie, r.annee)]
        n = len(values)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= est <= values[hi - 1]


def test_top_imputations_thresholds(spark):
    con = duck_for(sf_dir("sf0.01"))
    s = common.sql_strip("imputation")
    counts = dict(con.execute(f"""SELECT {s}, count(*) FROM (SELECT imputation FROM incidents UNION ALL
        SELECT imputation FROM manoeuvres) u WHERE {s} IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(counts.values())
    got = {r[0]: r[1] for r in reports.approx_top_imputations(spark, sf_dir("sf0.01")).collect()}
    for unit, n in counts.items():
        if n >= 0.01 * total:
            assert unit in got
        if n < 0.005 * total:
            assert unit not in got
    for unit, est in got.items():
        assert abs(est - counts[unit]) <= 0.001 * total
