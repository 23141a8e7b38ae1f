"""Likely intended charge units for events charged to a unit that nobody knows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _near_pairs(unknown: DataFrame, known: DataFrame, max_edits: int) -> DataFrame:
    """``(unknown, known, edits)`` for all texts at most ``max_edits`` single-character edits apart.

    A known text is cut into ``max_edits + 1`` pieces.  Since each edit can
    spoil one piece only, one of them stands unchanged in the other text, moved
    by ``max_edits`` characters at most.  Joining on that piece finds every
    pair without comparing all texts with all others.
    """
    pieces, text = max_edits + 1, F.col("text")

    def cut(length: Column, piece: Column) -> tuple[Column, Column]:
        start = F.floor(length * piece / pieces)
        return start, F.floor(length * (piece + 1) / pieces) - start

    def spread(start: Column, end: Column, make) -> Column:
        return F.flatten(F.transform(F.sequence(start, end), make))

    def piece_key(length: Column, piece: Column, own: Column) -> Column:
        return F.struct(length.cast("long").alias("length"), piece.cast("long").alias("piece"), own.alias("own"))

    def long(value: int) -> Column:
        return F.lit(value).cast("long")

    size = F.length("text").cast("long")
    of_known = F.transform(F.sequence(long(0), long(max_edits)), lambda i: piece_key(
        size, i, F.substring(text, cut(size, i)[0].cast("int") + 1, cut(size, i)[1].cast("int"))))

    def moved(length: Column, i: Column) -> Column:
        start, width = cut(length, i)
        first, last = F.greatest(start - max_edits, long(0)), F.least(start + max_edits, size - width)
        found = F.transform(F.sequence(first, F.greatest(first, last)), lambda at: piece_key(
            length, i, F.substring(text, at.cast("int") + 1, width.cast("int"))))
        return F.when(last >= first, found).otherwise(F.array().cast(found_type))

    found_type = "array<struct<length:bigint,piece:bigint,own:string>>"
    of_unknown = spread(F.greatest(size - max_edits, long(0)), size + max_edits,
                        lambda length: spread(long(0), long(max_edits), lambda i: moved(length, i)))
    left = unknown.select(text.alias("unknown"), F.explode(F.array_distinct(of_unknown)).alias("key"))
    right = known.select(text.alias("known"), F.explode(of_known).alias("key"))
    edits = F.levenshtein("unknown", "known", max_edits)
    return left.join(right, "key").select("unknown", "known").distinct() \
        .withColumn("edits", edits).where("edits >= 0")


def imputation_suggestions(events: DataFrame, structures: DataFrame, max_edits: int = 2) -> DataFrame:
    """Every unknown unit of ``events`` with the nearest known units that have a segment, and what it is charged with.

    Units are compared in lower case.  Equally near ones all appear; a unit
    with none within ``max_edits`` edits gives no row.
    """
    known = structures.where("imputation IS NOT NULL")
    charged = events.groupBy("imputation").agg(F.count(F.lit(1)).alias("events"),
                                               F.coalesce(F.sum("end_mwh_2"), F.lit(0.0)).alias("end_kwh_2"))
    unknown = charged.where("imputation IS NOT NULL").join(known.select("imputation").distinct(), "imputation", "left_anti") \
        .withColumn("text", F.lower("imputation"))
    candidates = known.where("segment IS NOT NULL").select(F.col("imputation").alias("suggestion")).distinct() \
        .withColumn("known", F.lower("suggestion"))
    pairs = _near_pairs(unknown.select("text").distinct(), candidates.select(F.col("known").alias("text")).distinct(), max_edits)
    nearest = pairs.withColumn("least", F.min("edits").over(Window.partitionBy("unknown"))).where("edits = least")
    return (unknown.join(nearest, F.col("text") == F.col("unknown")).join(candidates, "known")
            .select("imputation", "suggestion", "edits", "events", "end_kwh_2"))
