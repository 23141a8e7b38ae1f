"""Delivered energy: monthly series, year-to-date sums, average power, forecast.

The readings table is the largest input.  It is reduced to one row per
calendar month by a partial-then-final aggregation before anything else
touches it, so every later step works on a series whose size is bounded by
the calendar (twelve rows a year), not by the data volume.  Such series are
safe to broadcast, and a window over the whole series (its latest month, its
last row) runs on a few dozen rows; keeping those steps as windows over one
aggregate means the readings are scanned once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmetrics.functions import calendar as cal
from voltmetrics.functions import power
from voltmetrics.functions.text import lowercase_headers
from voltmetrics.sources.extracts import FIRST_EVENT_YEAR

GRACE_DAY = 5          # before this day of the month the previous month is still open
FORECAST_HORIZON = 2   # months appended by the carry-forward forecast

ENERGY_COLUMNS = ["date_mois", "energie", "depart", "poste_source", "annee"]


def history_clean(history: DataFrame, first_year: int = FIRST_EVENT_YEAR) -> DataFrame:
    """Energy-history workbook: lower-case headers, exact repeats removed, ``first_year`` on.

    Values are unchanged: ``date_mois`` stays as written, even when it is not the
    first of a month.  The year predicate commutes with the whole-row distinct,
    so it is applied first and reaches the scan.
    """
    h = lowercase_headers(history)
    return (h.where(cal.since_year("date_mois", first_year, kind="date"))
            .distinct()
            .withColumn("annee", F.year("date_mois")))


def energy_rows(live: DataFrame, history: DataFrame) -> DataFrame:
    """History rows followed by live rows, five columns, NaN energy as null."""
    hist = history.select(
        "date_mois",
        F.nanvl(F.col("energie"), F.lit(None).cast("double")).alias("energie"),
        "depart", "poste_source", "annee")
    return hist.unionByName(live.select(*ENERGY_COLUMNS))


def with_energy_calendar(rows: DataFrame, anchor_rows: DataFrame | None = None) -> DataFrame:
    """Calendar columns of every energy row.

    ``rg_semaine`` counts weeks from the earliest ``date_mois`` of the whole
    table.  That anchor is a global minimum: a one-row partial aggregate that is
    broadcast back, not a window over all rows.  Pass ``anchor_rows`` (any frame
    with the same ``date_mois`` values, repeats allowed) to take the minimum
    from a cheaper plan than ``rows``.
    """
    anchor = (rows if anchor_rows is None else anchor_rows).agg(
        F.min("date_mois").alias("_anchor"))
    d = F.col("date_mois")
    return (rows.crossJoin(F.broadcast(anchor))
            .select(*ENERGY_COLUMNS,
                    cal.month_start(d).alias("debut_mois"),
                    cal.iso_week_number(d).alias("numsem_iso"),
                    F.year(d).alias("annee_iso"),
                    cal.month_abbrev(d).alias("mois_mmm"),
                    cal.month_abbrev_year(d).alias("mois_mmm_aa"),
                    cal.week_rank(d, "_anchor").alias("rg_semaine"),
                    cal.iso_week_label(F.year(d), cal.iso_week_number(d)).alias("num_sem"),
                    F.month(d).alias("num_mois"),
                    cal.year_month_dash(d).alias("mois")))


def monthly_energy(rows: DataFrame) -> DataFrame:
    """One row per calendar month with any energy row.

    ``energie`` sums the non-null values (0 when all are null); overlapping
    sources both count.  ``nombre_heures`` is the month's hours when at least
    one value is non-null, else 0, so a month never gets two hour values.
    Output keeps ``month`` (first day) for ordering and joins.
    """
    m = cal.month_start("date_mois")
    return (rows.groupBy(m.alias("month"))
            .agg(F.coalesce(F.sum("energie"), F.lit(0.0)).alias("energie"),
                 F.count("energie").alias("_n"))
            .select("month",
                    F.year("month").alias("annee"),
                    F.month("month").alias("mois"),
                    "energie",
                    F.when(F.col("_n") > 0, cal.hours_in_month("month"))
                     .otherwise(F.lit(0)).cast("int").alias("nombre_heures")))


def trim_open_months(monthly: DataFrame, as_of: dt.date, grace_day: int = GRACE_DAY) -> DataFrame:
    """Drop the trailing months still open on ``as_of``.

    ``cur`` is the month of ``as_of``; ``cutoff`` is ``cur`` from ``grace_day``
    on, else the month before.  A month is kept when it is before ``cutoff``, or
    every month is kept when any month lies after ``cur`` (a future-dated month
    disables trimming, as only trailing months were ever considered).
    """
    cur = cal.first_of_month(as_of)
    cutoff = cur if as_of.day >= grace_day else cal.add_months(cur, -1)
    latest = F.max("month").over(Window.partitionBy())
    return (monthly.withColumn("_latest", latest)
            .where((F.col("month") < cal.date_literal(cutoff))
                   | (F.col("_latest") > cal.date_literal(cur)))
            .drop("_latest"))


def _ytd_window():
    return (Window.partitionBy("annee").orderBy("month")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def ytd_energy_hours(monthly: DataFrame) -> DataFrame:
    """Running sums of energy and hours per year, in month order."""
    w = _ytd_window()
    return (monthly
            .withColumn("energie_Cumul", F.sum("energie").over(w))
            .withColumn("NBH_Cumul", F.sum("nombre_heures").over(w).cast("int")))


def _forecast_rows(series: DataFrame, horizon: int) -> DataFrame:
    """``horizon`` months after the last month, repeating its energy with their own hours."""
    newest_first = Window.partitionBy().orderBy(F.desc("month"))
    last = series.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") == 1)
    steps = last.select(
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step"),
        F.col("month").alias("_last_month"), "energie",
        power.pmoy_month("energie", "nombre_heures").alias("_pmoym_last"))
    month = F.add_months("_last_month", F.col("_step"))
    return steps.select(
        month.alias("month"), F.year(month).alias("annee"), F.month(month).alias("mois"),
        "energie", cal.hours_in_month(month).alias("nombre_heures"),
        "_pmoym_last", F.lit(True).alias("is_forecast"))


POWER_COLUMNS = ["annee", "mois", "energie", "nombre_heures", "energie_Cumul", "NBH_Cumul",
                 "PmoyJ", "PmoyH", "PmoyM", "PmoyA"]


def power_series(series: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Append the carry-forward forecast, then YTD sums and the four average powers.

    The forecast rows go in before the running sums, so the per-year window
    restarts them in January.  ``PmoyM`` of a forecast row is copied from the
    last real month; the other powers follow from the repeated energy.  An empty
    series stays empty.  Keeps ``month`` and ``is_forecast``.
    """
    base = series.select("month", "annee", "mois", "energie", "nombre_heures",
                         F.lit(None).cast("double").alias("_pmoym_last"),
                         F.lit(False).alias("is_forecast"))
    if horizon > 0:
        base = base.unionByName(_forecast_rows(series, horizon))
    ytd = ytd_energy_hours(base)
    return ytd.select(
        "month", "annee", "mois", "energie", "nombre_heures", "energie_Cumul", "NBH_Cumul",
        power.pmoy_day_basis("energie").alias("PmoyJ"),
        power.pmoy_week_basis("energie").alias("PmoyH"),
        F.when(F.col("is_forecast"), F.col("_pmoym_last"))
         .otherwise(power.pmoy_month("energie", "nombre_heures")).alias("PmoyM"),
        power.pmoy_year("energie_Cumul", "NBH_Cumul").alias("PmoyA"),
        "is_forecast")


def monthly_power(monthly: DataFrame, as_of: dt.date, horizon: int = FORECAST_HORIZON,
                  grace_day: int = GRACE_DAY) -> DataFrame:
    """Trimmed monthly series with YTD sums, average powers and the forecast months."""
    return power_series(trim_open_months(monthly, as_of, grace_day), horizon)


def carry_forward_forecast(monthly: DataFrame, as_of: dt.date, horizon: int,
                           grace_day: int = GRACE_DAY) -> DataFrame:
    """Only the ``horizon`` forecast months of :func:`monthly_power`."""
    return (monthly_power(monthly, as_of, horizon, grace_day)
            .where(F.col("is_forecast")))


def latest_months(series: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` latest months, ranked 1 (latest) to ``k``; a top-k over a bounded series."""
    top = series.orderBy(F.desc("month")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("month"))).alias("rank"),
                      "annee", "mois", "energie")


def month_total_per_reading(readings: DataFrame) -> DataFrame:
    """Each energy row with its month's total and that total over the row's hours (kW).

    Totals are grouped on the ``MMM-yy`` label; the label table has one row per
    calendar month, so it is broadcast back to the rows.
    """
    totals = (readings.groupBy("mois_mmm_aa")
              .agg(F.coalesce(F.sum("energie"), F.lit(0.0)).alias("energie_mois")))
    hours = F.when(F.col("energie").isNotNull(), cal.hours_in_month("date_mois")).otherwise(F.lit(0))
    return (readings.join(F.broadcast(totals), "mois_mmm_aa", "left")
            .select("date_mois", "depart", "energie", "mois_mmm_aa", "energie_mois",
                    hours.cast("int").alias("nombre_heures"))
            .withColumn("pmoym_kw", F.try_divide(F.col("energie_mois"),
                                                 F.col("nombre_heures").cast("double"))))
