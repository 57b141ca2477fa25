"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in ``links``.

    ``links`` has the columns ``a`` and ``b``. In each round every node takes
    the smallest label among its neighbours, then the label of that label, so
    long chains shorten by half. Rounds are cut off by checkpoints.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("source", "target").checkpoint()
    labels = both.groupBy(F.col("source").alias("node")).agg(F.min("target").alias("near"))
    labels = labels.select("node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        offers = both.join(labels, F.col("source") == F.col("node")).groupBy("target").agg(F.min("component").alias("offer"))
        taken = labels.join(offers, F.col("node") == F.col("target")).select(
            "node", F.least("component", "offer").alias("next"), "component"
        )
        heads = labels.select(F.col("node").alias("head"), F.col("component").alias("beyond"))
        following = taken.join(heads, F.col("next") == F.col("head")).select(
            "node", F.least("next", "beyond").alias("component"), (F.least("next", "beyond") != F.col("component")).alias("moved")
        ).checkpoint()
        labels = following.select("node", "component")
        if following.where("moved").isEmpty():
            return labels
