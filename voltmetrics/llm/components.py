"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmetrics.session import shared_dir


def _smallest(links: DataFrame) -> DataFrame:
    """Each link ``(u, v)`` with ``m``, the smallest node among ``u`` and its partners.

    The minimum is aggregated first and joined back, so that a node with very
    many partners is combined before the shuffle and can be split in the join.
    """
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least.select("u", F.least("u", "m").alias("m")), "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u <> v").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    near = _smallest(down)
    return (near.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(near.select("u", F.col("m").alias("v"))).where("u <> v").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(u, v)``; the root is the component's smallest node.

    Alternates large-star and small-star steps until nothing changes: the
    number of links never grows and the rounds grow with the logarithm of the
    longest path.  Every round is checkpointed to the shared folder, so a lost
    executor costs one round at most.  Nodes of links to themselves alone do
    not appear; an empty table gives an empty table.
    """
    shared_dir(links.sparkSession)
    state = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")))
    links = links.where("u <> v").select("u", "v").distinct().checkpoint()
    before = None
    while True:
        now = links.agg(state).first()[0]
        if now[0] == 0 or now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
        before = now
        links = _small_star(_large_star(links)).checkpoint()
