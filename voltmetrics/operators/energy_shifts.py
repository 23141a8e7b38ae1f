"""Lasting changes in a feeder's share of the grid's energy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmetrics.functions import calendar as cal
from voltmetrics.operators.energy import trim_open_months

# What a cut costs, in typical squared steps times the logarithm of the series' length.
CUT_COST = 3.0
SPANS = "depart string, first_month date, last_month date, months bigint, mean_share double, change double"


def span_starts(values: np.ndarray, cut_cost: float = CUT_COST) -> list[int]:
    """Where the spans begin that cut a series at the least cost.

    The cost adds up the squared distances to each span's mean and
    ``cut_cost * v * ln(n)`` for every cut, where ``v`` is the squared median
    step between neighbours.  Equal costs are settled by fewer, then by earlier
    cuts.  The best way to go on from each entry is found from the end
    backwards.
    """
    n = len(values)
    penalty = cut_cost * float(np.median(np.abs(np.diff(values)))) ** 2 * np.log(n) if n > 1 else 0.0
    # What rounding may make of two equal costs.
    even = 1e-12 * float(((values - values.mean()) ** 2).sum())
    cost, cuts, onward = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n, n)
    for start in range(n - 1, -1, -1):
        steps = values[start:] - values[start]
        spread = np.maximum(np.cumsum(steps ** 2) - np.cumsum(steps) ** 2 / np.arange(1, n - start + 1), 0)
        ends = np.arange(start + 1, n + 1)
        total = spread + cost[ends] + np.where(ends < n, penalty, 0)
        number = cuts[ends] + (ends < n)
        near = np.flatnonzero(total <= total.min() + even)
        best = near[np.lexsort((near, number[near]))[0]]
        cost[start], cuts[start], onward[start] = total[best], number[best], ends[best]
    found, at = [], 0
    while at < n:
        found.append(at)
        at = int(onward[at])
    return found


def _spans(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("month")
    months, shares = series["month"].tolist(), series["share"].to_numpy()
    starts = span_starts(shares)
    ends = [*starts[1:], len(shares)]
    means = [float(shares[a:b].mean()) for a, b in zip(starts, ends)]
    changes = [None, *(after / before - 1 if before else None for before, after in zip(means, means[1:]))]
    return pd.DataFrame({
        "depart": series["depart"].iloc[0], "first_month": [months[a] for a in starts],
        "last_month": [months[b - 1] for b in ends], "months": [b - a for a, b in zip(starts, ends)],
        "mean_share": means, "change": pd.Series(changes, dtype="float64")})


def feeder_energy_shifts(shares: DataFrame, as_of: dt.date) -> DataFrame:
    """Spans in which a feeder's share stayed level, from ``shares(depart, month, share)``.

    Only months that are complete on ``as_of`` count; missing months and null
    shares are skipped.  A feeder's series has one entry a month, so each fits
    a task easily however many readings stand behind it.  ``change`` compares
    with the span before and is null for the first, or after a mean of zero.
    """
    months = trim_open_months(shares.select("month").distinct(), as_of)
    # One row per calendar month.
    kept = shares.where("share IS NOT NULL").join(F.broadcast(months), "month", "left_semi")
    return kept.select("depart", "month", "share").groupBy("depart").applyInPandas(_spans, SPANS)


def level_since(monthly: list[tuple[dt.date, float]]) -> dt.date:
    """First month of the last level span of a monthly series, by energy per day."""
    series = sorted(monthly)
    return series[span_starts(np.array([energy / cal.days_in_month(month) for month, energy in series]))[-1]][0]
