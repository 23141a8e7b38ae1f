"""History of a table that arrives as full extracts: each row version with the period in which it held.

The history lies in two tables.  ``open`` holds the versions that the latest
extract still shows and is written anew with each extract; ``closed`` holds
those that ended and only grows.  Both are written before the run is recorded
in ``_runs``, which decides what is current, so a stopped run leaves nothing
but folders that no reader sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmetrics.functions.calendar import date_literal
from voltmetrics.sinks.incremental import read_or_empty
from voltmetrics.sinks.publish import run_id

RUNS = "day date, run string"


def _stored(spark: SparkSession, root: str, part: str, columns: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/{part}", f"{columns}, run string")


def history(spark: SparkSession, root: str, columns: str) -> DataFrame:
    """All versions with ``valid_from`` and ``valid_to``; the latter is null while a version holds.

    ``columns`` are those of the extracts, as in a schema string.
    """
    runs = read_or_empty(spark, f"{root}/_runs", RUNS)
    latest = runs.agg(F.max_by("run", "day").alias("run"))
    ended = _stored(spark, root, "closed", f"{columns}, valid_from date, valid_to date").join(runs.select("run"), "run")
    held = _stored(spark, root, "open", f"{columns}, valid_from date").join(latest, "run") \
        .withColumn("valid_to", F.lit(None).cast("date"))
    return ended.unionByName(held).drop("run")


def state_on(versions: DataFrame, day: dt.date) -> DataFrame:
    """The extract of ``day``, rebuilt from its history."""
    at = date_literal(day)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))) \
        .drop("valid_from", "valid_to")


def add_extract(extract: DataFrame, day: dt.date, root: str, key: str, compared: list[str]) -> None:
    """Bring the history at ``root`` up to date with the full ``extract`` of ``day``.

    A version ends when its row is missing from the extract or differs in
    ``compared`` (nulls are equal).  ``key`` names a row and appears once in an
    extract.  Extracts are taken in the order of their days; one that isn't
    later than the last one taken changes nothing.
    """
    spark = extract.sparkSession
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extract.schema.fields)
    last = read_or_empty(spark, f"{root}/_runs", RUNS).agg(F.max("day"), F.max_by("run", "day")).first()
    if last[0] is not None and day <= last[0]:
        return
    run = run_id()
    held = _stored(spark, root, "open", f"{columns}, valid_from date").where(F.col("run") == F.lit(last[1])).drop("run")
    old, new = held.select(F.col(key).alias("old_key"), F.struct("*").alias("old")), \
        extract.select(F.col(key).alias("new_key"), F.struct("*").alias("new"))
    pairs = old.join(new, F.col("old_key") == F.col("new_key"), "full")
    same = F.lit(True)
    for column in compared:
        same &= F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
    goes_on = F.col("old").isNotNull() & F.col("new").isNotNull() & same
    pairs.where(F.col("old").isNotNull() & ~goes_on).select("old.*", date_literal(day).alias("valid_to")) \
        .write.parquet(f"{root}/closed/run={run}")
    begun = F.struct("new.*", date_literal(day).alias("valid_from"))
    pairs.where("new IS NOT NULL").select(F.when(goes_on, F.col("old")).otherwise(begun).alias("row")).select("row.*") \
        .write.parquet(f"{root}/open/run={run}")
    spark.createDataFrame([(day, run)], RUNS).coalesce(1).write.parquet(f"{root}/_runs/added={run}")
