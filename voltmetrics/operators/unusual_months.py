"""Months in which a feeder delivered far more or less than its level and season suggest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmetrics.operators.energy import trim_open_months

# A month's level is the median of so many months on either side and its own.
HALF_YEAR = 6
# A season is known from so many years on.
LEAST_YEARS = 3
# How many typical deviations make a month unusual, and the least deviation (a share) taken for typical.
LIMIT, LEAST_TYPICAL = 5.0, 0.01
# The median distance of normally spread values, in standard deviations, is one over this.
NORMAL = 1.4826


def _middle(values: Column) -> Column:
    """The median of an array without nulls; null if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def feeder_unusual_months(monthly: DataFrame, as_of: dt.date) -> DataFrame:
    """What each feeder's months should have delivered, from ``monthly(depart, month, energie)``.

    Energy is taken as level times season times the rest.  Both factors are
    medians, so that the unusual months don't bend them; the season is worked
    out first and taken off before the level is, as the months at either end of
    a series have neighbours on one side only.  ``deviations`` is the rest,
    counted in the feeder's typical deviations.

    Only months complete on ``as_of`` count.  Months without positive energy are
    gaps: they have an expected energy but no verdict.  Calendar months seen in
    fewer than three years have neither.  Everything is worked out within a
    feeder, which has one row a month, in a single shuffle of those.
    """
    complete = trim_open_months(monthly.select("month").distinct(), as_of)
    rows = monthly.join(F.broadcast(complete), "month", "left_semi").select(
        "depart", "month", "energie", F.when(F.col("energie") > 0, F.log("energie")).alias("log"),
        (F.year("month") * 12 + F.month("month")).alias("nth"), F.month("month").alias("season_of"))
    feeder = Window.partitionBy("depart")
    season = Window.partitionBy("depart", "season_of")
    around = feeder.orderBy("nth").rangeBetween(-HALF_YEAR, HALF_YEAR)
    found = (rows.withColumn("level", _middle(F.collect_list("log").over(around)))
             .withColumn("season", F.when(F.count("log").over(season) >= LEAST_YEARS,
                                          F.median(F.col("log") - F.col("level")).over(season)))
             .withColumn("level", _middle(F.collect_list(F.col("log") - F.col("season")).over(around)))
             .withColumn("rest", F.col("log") - F.col("level") - F.col("season"))
             .withColumn("typical", F.greatest(F.median(F.abs("rest")).over(feeder) * NORMAL, F.lit(LEAST_TYPICAL))))
    deviations = F.col("rest") / F.col("typical")
    return found.select("depart", "month", "energie", F.exp(F.col("level") + F.col("season")).alias("expected"),
                        deviations.alias("deviations"), (F.abs(deviations) > LIMIT).alias("unusual"))
