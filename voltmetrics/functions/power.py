"""Average power (MW) and equivalent outage time (TMC).

``E`` is a month's delivered energy in kWh and ``H`` its countable hours.  A
zero divisor yields null rather than infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_31_DAYS = 744.0   # daily basis: always 31 days of 24 hours
HOURS_PER_4_WEEKS = 672.0   # weekly basis: always 4 weeks of 168 hours


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pmoy_day_basis(energy: Column | str) -> Column:
    """PmoyJ = E / 744 / 1000."""
    return _c(energy) / F.lit(31 * 24.0) / F.lit(1000.0)


def pmoy_week_basis(energy: Column | str) -> Column:
    """PmoyH = E / 4 / 168 / 1000."""
    return _c(energy) / F.lit(4.0) / F.lit(168.0) / F.lit(1000.0)


def pmoy_month(energy: Column | str, hours: Column | str) -> Column:
    """PmoyM = E / H / 1000, null when H is 0."""
    return F.try_divide(_c(energy), _c(hours).cast("double")) / F.lit(1000.0)


def pmoy_year(ytd_energy: Column | str, ytd_hours: Column | str) -> Column:
    """PmoyA = YTD energy / YTD hours / 1000, null when YTD hours are 0."""
    return F.try_divide(_c(ytd_energy), _c(ytd_hours).cast("double")) / F.lit(1000.0)


def kwh_to_mwh(col: Column | str) -> Column:
    return _c(col) / F.lit(1000.0)


def kwh_to_gwh(col: Column | str) -> Column:
    return _c(col) / F.lit(1000000.0)


def tmc_hours(end_mwh: Column | str, pmoy_mw: Column | str) -> Column:
    """Hours of whole-grid supply the unserved energy is worth; null on a null or zero power."""
    return F.try_divide(_c(end_mwh), _c(pmoy_mw))


def round_half_even(col: Column | str) -> Column:
    return F.bround(_c(col), 0)
