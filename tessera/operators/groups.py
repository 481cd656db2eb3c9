"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """The group of every key in ``links`` (columns a and b): rows of key and first, the group's smallest key.

    Each pass takes the smallest label among a key's partners and then the label of that label, so the
    passes grow with the logarithm of a group's longest chain. Every pass is checkpointed, which keeps
    the plan short and survives lost executors.
    """
    both = links.select(F.col("a").alias("key"), F.col("b").alias("near"))
    both = both.union(both.select("near", "key")).where("key != near").distinct().checkpoint()
    labels = both.groupBy("key").agg(F.min("near").alias("near")).select("key", F.least("key", "near").alias("first")).checkpoint()
    while True:
        known = labels.select(F.col("key").alias("near"), F.col("first").alias("offered"))
        offers = both.join(known, "near").groupBy("key").agg(F.min("offered").alias("offered"))
        nearer = labels.join(offers, "key").select("key", "first", F.least("first", "offered").alias("near"))
        jumped = nearer.join(known, "near").select("key", "first", F.least("near", "offered").alias("next")).checkpoint()
        labels = jumped.select("key", F.col("next").alias("first"))
        if jumped.where("next != first").isEmpty():
            return labels
