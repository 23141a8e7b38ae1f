"""Outage durations and unserved energy.

Timestamps are ``TIMESTAMP_NTZ``; ``timestampdiff`` on them is wall-clock
arithmetic, so no time-zone or daylight-saving shift enters a duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An outage of this many minutes or less counts as zero unserved energy.
SHORT_OUTAGE_MINUTES = 3.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Elapsed minutes truncated toward zero; null if either end is null."""
    return F.timestamp_diff("MINUTE", _c(start), _c(end))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed seconds (microsecond precision); null if either end is null."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(1e6)


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed minutes; 0 when either end is null; negative when reversed."""
    return F.coalesce(elapsed_seconds(start, end) / F.lit(60.0), F.lit(0.0))


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed hours; 0 when either end is null; negative when reversed."""
    return F.coalesce(elapsed_seconds(start, end) / F.lit(3600.0), F.lit(0.0))


def unserved_energy(load_kw: Column | str, hours: Column | str) -> Column:
    """Interrupted load (kW) times duration (h): kWh; null when the load is null."""
    return _c(load_kw) * _c(hours)


def short_outage_exclusion(minutes: Column | str, energy: Column | str,
                           threshold: float = SHORT_OUTAGE_MINUTES) -> Column:
    """Energy counted for the indicator: 0 for outages of ``threshold`` minutes or less."""
    return F.when(_c(minutes) <= F.lit(threshold), F.lit(0.0)).otherwise(_c(energy).cast("double"))


def time_of_day(ts: Column | str) -> Column:
    """Time of day as a timestamp on 1900-01-01, truncated to the second."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.lit(1900), F.lit(1), F.lit(1), F.hour(t), F.minute(t),
                                F.second(t).cast("decimal(8,6)"))
