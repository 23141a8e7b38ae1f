"""Feeder readings that arrive as text: one JSON object a line, every value a string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmetrics.schemas import FEEDER_READINGS


def readings_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading in the files, with its day and energy where they can be read.

    An unreadable or missing date gives null and keeps the row; so does an
    unreadable energy, and NaN counts as missing.  Names stay as written, and
    repeated lines stay repeated.
    """
    lines = spark.read.schema(", ".join(f"{name} string" for name in FEEDER_READINGS.names)).json(folder)
    energy = F.col("energie_livree").try_cast("double")
    return lines.select(
        F.col("libelle_direction").alias("dr"), F.col("libelle_ouvrage").alias("poste_source"),
        F.col("libelle_depart").alias("depart_el"),
        F.col("date_releve").try_cast("timestamp_ntz").cast("date").alias("date"),
        F.nanvl(energy, F.lit(None).cast("double")).alias("energie_livree"))
