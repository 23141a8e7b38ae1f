"""Monthly energy forecasts that add up from feeder to substation to grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmetrics.functions import calendar as cal
from voltmetrics.functions.text import strip_text
from voltmetrics.operators.energy import trim_open_months
from voltmetrics.operators.energy_shifts import level_since

TESTED_MONTHS, COMING_MONTHS = 6, 2
FORECAST = ("level string, substation string, feeder string, month date, energie double, forecast double")


def forecast_by_feeder(rows: DataFrame, monthly: DataFrame, as_of: dt.date) -> DataFrame:
    """Forecast of every feeder, substation and the grid: the last six complete months, and the two after them.

    The forecast of a month is the average energy per day since the grid's last
    lasting change, times the month's days.  All levels share that period and
    a missing month counts as no energy, so the forecast is a weighted sum of
    energy rows: feeders add up to their substation and substations to the grid
    by construction, and no level has to be adjusted to another.

    The tested months are forecast from the months before all of them, the
    coming ones from all months.  ``energie`` is what was delivered, null for the
    coming months.  A feeder or substation has rows only where the months used
    have energy rows of it.  ``monthly`` (one row a month, so it fits the driver)
    says which months are complete on ``as_of`` and where the level changed.
    """
    series = sorted((r["month"], r["energie"]) for r in trim_open_months(monthly, as_of).select("month", "energie").collect())
    spark = rows.sparkSession
    if not series:
        return spark.createDataFrame([], FORECAST)
    tested = [month for month, _ in series[-TESTED_MONTHS:]]
    coming = [cal.add_months(series[-1][0], step) for step in range(1, COMING_MONTHS + 1)]
    runs = [(coming, series), *([(tested, series[:-TESTED_MONTHS])] if len(series) > TESTED_MONTHS else [])]

    energy, aggregates, out = F.coalesce("energie", F.lit(0.0)), [], []
    for number, (months, used) in enumerate(runs):
        since, last = level_since(used), used[-1][0]
        days = sum(cal.days_in_month(month) for month, _ in used if month >= since)
        in_use = F.col("month") <= cal.date_literal(last)
        aggregates += [F.count(F.when(in_use, 1)).alias(f"rows_{number}"),
                       F.sum(F.when(in_use & (F.col("month") >= cal.date_literal(since)), energy)).alias(f"energy_{number}")]
        rate = F.coalesce(f"energy_{number}", F.lit(0.0)) / float(days)
        for month in months:
            actual = F.lit(None).cast("double") if month in coming else F.col(f"in_{month:%Y_%m}")
            out.append(F.struct(cal.date_literal(month).alias("month"), actual.alias("energie"),
                                (rate * cal.days_in_month(month)).alias("forecast"), F.col(f"rows_{number}").alias("used")))
    aggregates += [F.sum(F.when(F.col("month") == cal.date_literal(month), energy).otherwise(0.0)).alias(f"in_{month:%Y_%m}")
                   for month in tested]
    # One row per feeder, which the levels above are added up from.
    feeders = (rows.select(strip_text("poste_source").alias("substation"), strip_text("depart").alias("feeder"),
                           cal.month_start("date_mois").alias("month"), "energie")
               .groupBy("substation", "feeder").agg(*aggregates))
    sums = [F.sum(c).alias(c) for c in feeders.columns[2:]]
    levels = feeders.rollup("substation", "feeder").agg(F.grouping_id().alias("grouping"), *sums)
    name = F.when(F.col("grouping") == 0, "feeder").when(F.col("grouping") == 1, "substation").otherwise("grid")
    return (levels.select(name.alias("level"), "substation", "feeder", F.inline(F.array(*out)))
            .where("used > 0").drop("used"))
