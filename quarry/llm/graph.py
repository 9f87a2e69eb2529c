"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize, release


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _flatten(links: DataFrame) -> DataFrame:
    """Link every node, and all its neighbours below it, to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    across = (links.join(least, "a").where("b > low")
              .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return across.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component``, its smallest node.

    The smallest nodes themselves have no row.  ``links`` has bigint columns ``a`` and ``b``; order, repeats and self-links do not matter.  Two star
    operations alternate until each node hangs on its component's smallest one, which takes few rounds
    even for long chains.  Each round is stored in the checkpoint folder and the one before it removed.
    """
    current = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        following = materialize(_flatten(_towards_smallest(current)))
        release(current)
        current = following
