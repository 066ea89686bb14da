"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected to, as (node, component).

    `links` has long columns a and b. Every round gives each node the smallest label among its
    neighbours and then that label's own label, so the distance covered doubles; the rounds end when
    nothing changes. No links give no rows.
    """
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct()
    edges = stored(both.toDF("node", "other"), "links")
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = (edges.join(labels.select(F.col("node").alias("other"), "component"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        lowered = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                   F.least("component", "near").alias("component"))
        jumped = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        following = stored(lowered.join(jumped, "component").select(
            "node", "old", F.least("component", "further").alias("component")), "labels")
        labels = following.select("node", "component")
        if following.where("component <> old").isEmpty():
            return labels
