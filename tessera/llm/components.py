"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """Group the nodes of ``links`` (a, b) by reachability: one row (node, component) per node.

    ``component`` is the smallest node reachable. Every round takes the smallest label among a node
    and its neighbours and then the label of that label, so long chains halve with each round. Each
    round is checkpointed, which keeps plans short and lets lost executors recompute one round only.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")).checkpoint()
    for _ in range(MAX_ROUNDS):
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("nearest"))
            .join(labels.withColumnRenamed("node", "a"), "a")
            .select(F.col("a").alias("node"), "component", F.least("component", "nearest").alias("nearest"))
        )
        of_label = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        moved = (
            near.join(of_label, near["nearest"] == of_label["label"], "left")
            .select("node", F.least("nearest", "next").alias("component"), (F.col("component") > F.least("nearest", "next")).alias("moved"))
            .checkpoint()
        )
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
