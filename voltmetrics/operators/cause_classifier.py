"""Predict an incident's decoded cause from where, when, how much load and how long.

A random forest (Spark ML, trained with distributed aggregation of split
statistics) over the substation, start hour, month and weekday, interrupted
load and exact duration.  Rows are assigned to training or held-out by a hash
of the whole row, so the split is stable across runs and partitionings, and
every row is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmetrics.functions import durations as du
from voltmetrics.functions.text import strip_text

HELD_OUT_SHARE = 0.2
# Substations are hashed into this many features, so that their number has no limit.
SITE_FEATURES = 64


def cause_predictions(incidents: DataFrame, cause_codes: DataFrame, seed: int = 7) -> DataFrame:
    """Every incident with a known cause, its predicted cause and its split."""
    causes = cause_codes.select(F.col("code_cause"), F.col("description").alias("cause"))
    known = incidents.join(causes, incidents["cause"] == causes["code_cause"], "inner").drop(
        incidents["cause"])
    bucket = F.abs(F.xxhash64(*[F.col(c) for c in known.columns])) % F.lit(1000)
    rows = known.select(
        "date_heure_debut", "nom_expl", "cause",
        F.coalesce(strip_text("poste_nom_site"), F.lit("")).alias("site"),
        F.coalesce(F.hour("date_heure_debut"), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.month("date_heure_debut"), F.lit(0)).cast("double").alias("month"),
        F.coalesce(F.weekday("date_heure_debut"), F.lit(-1)).cast("double").alias("weekday"),
        F.coalesce(F.col("puissance_coupee"), F.lit(-1.0)).alias("load"),
        du.elapsed_minutes("date_heure_debut", "date_heure_fin").alias("minutes"),
        F.when(bucket < F.lit(int(HELD_OUT_SHARE * 1000)), "test").otherwise("train").alias("split"))
    label = StringIndexer(inputCol="cause", outputCol="label", handleInvalid="keep")
    site = FeatureHasher(inputCols=["site"], outputCol="site_hash", numFeatures=SITE_FEATURES)
    features = VectorAssembler(inputCols=["site_hash", "hour", "month", "weekday", "load", "minutes"],
                               outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=40,
                                    maxDepth=8, seed=seed)
    train = rows.where(F.col("split") == "train")
    fitted = Pipeline(stages=[label, site, features, forest]).fit(train)
    labels = fitted.stages[0].labelsArray[0]
    back = IndexToString(inputCol="prediction", outputCol="predicted_cause", labels=list(labels))
    return (back.transform(fitted.transform(rows))
            .select("date_heure_debut", "nom_expl", "cause", "predicted_cause", "split"))
