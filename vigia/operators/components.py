"""Connected components of a link table, as repeated joins on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.operators.stored import saved


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Relink every node's neighbours to the smallest node around it.

    ``larger`` moves the neighbours above a node, otherwise those below it and the
    node itself move.  Repeated in turn, both leave one star per component.
    """
    if larger:
        around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = around.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            smallest.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of links ``a``, ``b``.

    The rounds grow with the logarithm of the longest chain.  Each round is
    checkpointed to the shared folder, so lineage stays short and a lost executor
    costs one round at most.
    """
    links = saved(links.where("a != b"))
    seen = None
    while True:
        links = saved(_to_smallest(_to_smallest(links, larger=True), larger=False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = state
