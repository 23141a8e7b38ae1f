"""Days so exceptional that reliability reports set them apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A year's threshold rests on this many years before it, and lies this many deviations above their mean.
YEARS, DEVIATIONS = 5, 2.5


def daily_minutes(outages: DataFrame) -> DataFrame:
    """Outage minutes of each day, from ``outages(date_heure_debut, tmc_minutes)``, with the threshold of its year.

    The threshold is taken on the logarithm of the minutes of all days of the
    years before that had any; with fewer than two such days it is null.  All of
    this has one row a day at most.
    """
    day = F.to_date("date_heure_debut").alias("day")
    days = outages.groupBy(day).agg(F.sum(F.coalesce("tmc_minutes", F.lit(0.0))).alias("minutes")) \
        .withColumn("annee", F.year("day"))
    logs = F.log("minutes")
    later = F.explode(F.sequence(F.col("annee") + 1, F.col("annee") + YEARS)).alias("annee")
    limits = (days.where("minutes > 0").select(later, logs.alias("log")).groupBy("annee")
              .agg(F.exp(F.avg("log") + DEVIATIONS * F.stddev_samp("log")).alias("threshold")))
    return days.join(limits, "annee", "left").select("day", "annee", "minutes", "threshold")


def major_days(days: DataFrame) -> DataFrame:
    """The days of :func:`daily_minutes` above their year's threshold."""
    return days.where("minutes > threshold")


def reliability_by_year(days: DataFrame) -> DataFrame:
    """Each year's outage minutes, with and without its major days."""
    major = F.coalesce(F.col("minutes") > F.col("threshold"), F.lit(False))
    return days.groupBy("annee").agg(
        F.max("threshold").alias("threshold"), F.count(F.when(major, 1)).alias("major_days"),
        F.sum("minutes").alias("tmc_minutes"),
        F.sum(F.when(major, 0.0).otherwise(F.col("minutes"))).alias("tmc_without_major"))
