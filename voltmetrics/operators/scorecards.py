"""Equivalent outage time of segments and feeders, month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmetrics.functions import calendar as cal
from voltmetrics.functions.text import strip_text
from voltmetrics.operators.energy import trim_open_months

# The weekly basis of average power: four weeks of hours.
BASIS_HOURS = 672.0


def segment_outage_time(events: DataFrame, structures: DataFrame, power: DataFrame,
                        objectives: DataFrame) -> DataFrame:
    """TMC minutes of every segment and month of ``power``, year to date, beside the grid's objective.

    ``events`` carry a ``segment`` and ``end_mwh_2`` in kWh.  A month without
    power (null or zero) has null minutes and adds nothing to the year to date;
    a month without an objective of its own has a null one.  Months and segments
    come from the calendar and a workbook, so their product is small.
    """
    unserved = events.groupBy("segment", cal.month_start("date_heure_debut").alias("month")) \
        .agg(F.sum("end_mwh_2").alias("kwh"))
    year = Window.partitionBy(F.year("month")).orderBy("month")
    goals = (objectives.groupBy(cal.month_start("debut_mois").alias("month"))
             .agg(F.coalesce(F.sum("objectif_tmc"), F.lit(0.0)).alias("objective"))
             .select("month", F.sum("objective").over(year).alias("objective_ytd")))
    segments = structures.where("segment IS NOT NULL").select("segment").distinct()
    minutes = F.try_divide(F.coalesce("kwh", F.lit(0.0)) / 1000.0, F.col("PmoyH")) * 60.0
    to_date = Window.partitionBy("segment", "annee").orderBy("month")
    return (power.select("month", "annee", "mois", "PmoyH").join(goals, "month", "left")
            .crossJoin(F.broadcast(segments)).join(unserved, ["segment", "month"], "left")
            .withColumn("tmc_minutes", minutes)
            .select("annee", "mois", "segment", "tmc_minutes",
                    F.sum(F.coalesce("tmc_minutes", F.lit(0.0))).over(to_date).alias("tmc_ytd"), "objective_ytd"))


def feeder_own_outage_time(energy_rows: DataFrame, energy_dates: DataFrame, events: DataFrame,
                           as_of: dt.date) -> DataFrame:
    """Delivered energy, outages and outage minutes per feeder and complete month.

    The minutes measure unserved energy against the feeder's own average power.
    ``energy_dates`` holds the ``date_mois`` of every energy row and says which
    months are complete on ``as_of``.  Readings and events meet in one
    aggregation, which combines a busy feeder's rows before the shuffle.
    """
    none = F.lit(None).cast("double")
    rows = energy_rows.select(strip_text("depart").alias("feeder"), cal.month_start("date_mois").alias("month"),
                              "energie", F.lit(0).alias("event"), none.alias("kwh"))
    cuts = events.select(strip_text("ouvrage").alias("feeder"), F.col("debut_mois").alias("month"),
                         none.alias("energie"), F.lit(1).alias("event"), F.col("end_mwh_2").alias("kwh"))
    months = trim_open_months(energy_dates.select(cal.month_start("date_mois").alias("month")).distinct(), as_of)
    found = rows.unionByName(cuts).groupBy("feeder", "month").agg(
        F.coalesce(F.sum("energie"), F.lit(0.0)).alias("energie"), F.sum("event").alias("outages"),
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("unserved_kwh"))
    minutes = F.when(F.col("energie") > 0, F.col("unserved_kwh") / (F.col("energie") / BASIS_HOURS) * 60.0)
    # One row per calendar month.
    return found.join(F.broadcast(months), "month", "left_semi").select(
        "feeder", "month", "energie", "outages", "unserved_kwh", minutes.alias("outage_minutes"))
