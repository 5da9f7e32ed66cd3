"""Groups of rows that links connect, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node that its links (a, b) reach, as ``component``; nodes without links are left out.

    Every node takes the smallest label among its neighbours, then that
    label's own label, until nothing changes: about as many rounds as the
    logarithm of the longest chain. Minima are taken before rows move, so a
    node with very many links is no burden.
    """
    both = links.where("a <> b").select("a", "b").distinct()
    edges = checkpointed(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = checkpointed(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("component")))
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("m"))
        lower = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "m").alias("component"))
        lower = checkpointed(lower)
        jump = lower.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = checkpointed(lower.join(jump, "component").select("node", "old", F.least("component", "next").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
