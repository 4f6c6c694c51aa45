"""Connected components of a link table, as alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.plans.context import ensure_checkpoint_dir


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Link each node's listed neighbours, and the node, to the smallest of them.

    `pairs` holds (node, other).  The smallest neighbour is a grouped
    minimum, so a node with very many links is combined before the shuffle."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    moved = pairs.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(least.select("node", F.col("least").alias("other"))).where("node <> other").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of the links (a, b); root is the smallest node reachable.

    Each pass hangs larger neighbours, then smaller ones, onto the smallest
    known node, so the number of passes grows with the logarithm of the
    longest chain.  Every pass is checkpointed."""
    ensure_checkpoint_dir(links.sparkSession)
    state = None
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges = edges.where("node <> other").distinct().checkpoint()
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (
            both.where("other > node").join(least, "node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .where("node <> other").distinct()
        )
        edges = _to_smallest(large).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("root")).union(
                edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
            )
        state = now
