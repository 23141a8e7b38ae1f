"""Approximate aggregates: one pass over the raw data, bounded memory per group.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (Greenwald-
Khanna summaries) are mergeable sketches: every task builds a partial sketch
per group and only sketches cross the shuffle, so a hot group costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmetrics.functions.text import strip_text

DISTINCT_RSD = 0.01        # HyperLogLog++ relative standard deviation
QUANTILE_ACCURACY = 10000  # percentile_approx: rank error at most 1/accuracy of the group


def approx_distinct_feeders_month(live: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct (stripped) feeders reporting each month."""
    return (live.groupBy("date_mois")
            .agg(F.approx_count_distinct(strip_text("depart"), rsd).cast("double")
                 .alias("feeders_approx")))


def approx_duration_quantiles(events: DataFrame, quantiles=(0.5, 0.9, 0.99),
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of ``duree`` per kind and year, with exact counts."""
    d = events.where(F.col("duree").isNotNull())
    q = F.percentile_approx("duree", list(quantiles), accuracy)
    return (d.groupBy("typologie", "annee")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("typologie", "annee", "n",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def heavy_units(units: DataFrame, share: float = 0.0075) -> DataFrame:
    """Charge units holding at least ``share`` of all rows with a unit, with their row counts.

    Counts are combined map-side, so only one partial count per unit and task
    crosses the shuffle, and the total comes from the grouped counts rather
    than a second scan.  The counts are exact, which is within any error bound;
    the cut at ``share`` sits between the share that must be reported and the
    share that must not.
    """
    counts = (units.select(strip_text("imputation").alias("imputation"))
              .where(F.col("imputation").isNotNull())
              .groupBy("imputation").agg(F.count(F.lit(1)).alias("_rows")))
    total = counts.agg(F.sum("_rows").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("_rows") >= F.col("_total") * F.lit(share))
            .select("imputation", F.col("_rows").cast("double").alias("rows_approx")))
