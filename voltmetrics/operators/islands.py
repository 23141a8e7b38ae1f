"""Merge overlapping or touching outages of a feeder into continuous islands.

Gaps-and-islands needs, for every interval in start order, the latest end of
all earlier intervals of the same feeder: a prefix maximum.  A window
partitioned by feeder alone would put a hot feeder (a tenth of all events or
more) in one task, so the prefix is computed in two levels:

1. rows are cut into chunks of one feeder and one start day; each chunk gets
   its own prefix maximum in a window partitioned by ``(feeder, day)``;
2. each chunk's maximum end is reduced to one row per chunk, and a window over
   those chunk rows (a few thousand per feeder) gives the maximum of all
   earlier chunks, joined back on ``(feeder, day)``.

An interval starts an island when its start is after every earlier end.
Of rows tied on (start, end) only the first starts an island, so the second
prefix puts that row before the others.  The island of each interval is
identified by its island's start, a second prefix (the latest island start so
far) computed the same way; a grouped aggregation on ``(feeder, island_start)``
then forms the islands with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _prefix(df: DataFrame, value: str, out: str, inclusive: bool) -> DataFrame:
    """``out`` = max of ``value`` over earlier rows (and this row when ``inclusive``) of the feeder."""
    order = ["_start", "_end", F.asc_nulls_last(value)]
    frame_end = Window.currentRow if inclusive else -1
    local = (Window.partitionBy("_feeder", "_chunk").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, frame_end))
    chunks = (df.groupBy("_feeder", "_chunk").agg(F.max(value).alias("_chunk_max")))
    earlier = (Window.partitionBy("_feeder").orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select("_feeder", "_chunk", F.max("_chunk_max").over(earlier).alias("_before"))
    return (df.withColumn("_local", F.max(value).over(local))
            .join(chunks, ["_feeder", "_chunk"])
            .withColumn(out, F.greatest("_local", "_before"))
            .drop("_local", "_before"))


def outage_islands(intervals: DataFrame) -> DataFrame:
    """Islands of ``intervals`` (``feeder``, ``start``, ``end``, ``source``) per feeder.

    Intervals that overlap or touch (one ends exactly when another starts) join
    the same island, transitively.  Output: feeder, island_start, island_end,
    events, and a count per ``source`` value 'incident' / 'Manoeuvre'.
    """
    rows = intervals.select(F.col("feeder").alias("_feeder"), F.col("start").alias("_start"),
                            F.col("end").alias("_end"), F.col("source").alias("_source"),
                            F.to_date("start").alias("_chunk"))
    with_prev = _prefix(rows, "_end", "_prev_end", inclusive=False)
    flagged = with_prev.withColumn(
        "_island_head", F.when(F.col("_prev_end").isNull() | (F.col("_start") > F.col("_prev_end")),
                               F.col("_start")))
    with_island = _prefix(flagged, "_island_head", "_island", inclusive=True)
    return (with_island.groupBy(F.col("_feeder").alias("feeder"), F.col("_island").alias("island_start"))
            .agg(F.max("_end").alias("island_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("_source") == "incident", 1)).alias("incidents"),
                 F.count(F.when(F.col("_source") == "Manoeuvre", 1)).alias("manoeuvres")))
