"""Joins with tables that are small as a rule, such as one row per source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmetrics.session import shared_dir

# At about 100 bytes a row, 10 MB in each executor at most.
BROADCAST_ROWS = 100_000


def if_small(table: DataFrame) -> DataFrame:
    """``table``, computed once and marked for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    The other side of a join then stays where it is, whatever its hottest key.
    A larger table is joined by shuffle; with so many keys none is hot enough
    that adaptive execution could not split it.
    """
    shared_dir(table.sparkSession)
    kept = table.checkpoint()
    return F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept
