"""Learned forecast of monthly delivered energy, as an alternative to carry-forward.

The model learns each feeder's month energy from its own previous month, the
month before that, the same month a year earlier, and the calendar month
(season).  Training rows are feeder-months, so the training set grows with the
number of feeders; Spark ML fits the linear model with distributed
aggregation.  Lag features come from a window per feeder ordered by month,
whose size is bounded by the calendar (a few dozen rows per feeder), so the
hot feeder costs no more than any other.  Grid forecasts are the sum of the
feeder forecasts.

A month is forecast from the feeders that reported in the month before it,
which is all that is known when the forecast is made.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["lag1", "lag2", "lag12"]
SCORED = ["depart", "month", "energie", "lag1", "carried", "predicted"]


def _with_year_ago(rows: DataFrame, feeder_months: DataFrame) -> DataFrame:
    year_ago = feeder_months.select("depart", F.add_months("month", 12).alias("month"), F.col("energie").alias("lag12"))
    return (rows.join(year_ago, ["depart", "month"], "left")
            .withColumn("lag12", F.coalesce("lag12", F.lit(0.0)))
            .withColumn("calendar_month", F.month("month") - F.lit(1)))


def feeder_lags(feeder_months: DataFrame) -> DataFrame:
    """Lag features of every feeder and month that follows a month with energy of that feeder.

    ``feeder_months`` holds ``depart``, ``month`` and ``energie``.  The month after
    a feeder's last one is included, with null ``energie``.  Missing older lags are 0.
    """
    known = feeder_months.select("depart", "month", "energie")
    following = known.select("depart", F.add_months("month", 1).alias("month"), F.lit(None).cast("double").alias("energie"))
    df = known.unionByName(following).groupBy("depart", "month").agg(F.max("energie").alias("energie"))
    w = Window.partitionBy("depart").orderBy("month")
    for name, k in (("lag1", 1), ("lag2", 2)):
        df = df.withColumn(name, F.when(F.lag("month", k).over(w) == F.add_months("month", -k),
                                        F.lag("energie", k).over(w)))
    return _with_year_ago(df.where("lag1 IS NOT NULL").fillna(0.0, ["lag2"]).withColumn("carried", F.col("lag1")),
                          feeder_months)


def _following_month(scored: DataFrame, feeder_months: DataFrame, model: PipelineModel) -> DataFrame:
    """Forecast the month after that of ``scored`` from the forecasts in it."""
    rows = scored.select("depart", F.add_months("month", 1).alias("month"), F.lit(None).cast("double").alias("energie"),
                         F.col("predicted").alias("lag1"), F.col("lag1").alias("lag2"), "carried")
    return model.transform(_with_year_ago(rows, feeder_months)).select(SCORED)


def energy_forecast(feeder_months: DataFrame, test_from: dt.date, first_open: dt.date, horizon: int = 2) -> DataFrame:
    """Grid energy per month: actual, learned forecast and carry-forward.

    ``feeder_months`` ends before ``first_open``.  ``split`` is ``train`` before
    ``test_from``, then ``test``, and ``forecast`` for the ``horizon`` months from
    ``first_open`` on, whose actual energy is null.
    """
    rows = feeder_lags(feeder_months)
    cut, opened = F.lit(test_from).cast("date"), F.lit(first_open).cast("date")
    model = Pipeline(stages=[
        OneHotEncoder(inputCols=["calendar_month"], outputCols=["season"], dropLast=True,
                      handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES + ["season"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="energie", predictionCol="predicted",
                         regParam=0.01, elasticNetParam=0.0),
    ]).fit(rows.where((F.col("month") < cut) & F.col("energie").isNotNull()))
    scored = model.transform(rows).select(SCORED)
    latest = scored.where(F.col("month") == opened)
    for _ in range(horizon - 1):
        latest = _following_month(latest, feeder_months, model)
        scored = scored.unionByName(latest)
    forecasts = scored.groupBy("month").agg(F.sum("predicted").alias("predicted"), F.sum("carried").alias("carry_forward"))
    actuals = feeder_months.groupBy("month").agg(F.sum("energie").alias("actual"))
    # Both have one row per calendar month.
    return (forecasts.join(F.broadcast(actuals), "month", "left")
            .select("month", "actual", "predicted", "carry_forward",
                    F.when(F.col("month") < cut, "train").when(F.col("month") < opened, "test")
                    .otherwise("forecast").alias("split"))
            .withColumn("ape", F.try_divide(F.abs(F.col("actual") - F.col("predicted")),
                                            F.abs(F.col("actual"))))
            .withColumn("carry_forward_ape",
                        F.try_divide(F.abs(F.col("actual") - F.col("carry_forward")),
                                     F.abs(F.col("actual")))))
