"""Connected components of an undirected graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.sources.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: (node, component), named by its least node.

    ``edges`` has the columns ``a`` and ``b``; repeated, reversed and looping
    edges do no harm, edges with a null end are left out. In each round a node
    takes the least label among its neighbours and then its label's own label,
    which halves long chains, so the rounds grow with the logarithm of a
    component's diameter. A node's rows are combined before they are shuffled.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a is not null and b is not null")
    both = stored(edges.union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lowered = stored(
            labels.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("before")),
            "labels",
        )
        own = lowered.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = stored(
            lowered.join(own, "component").select("node", F.col("next").alias("component"), (F.col("next") < F.col("before")).alias("changed")),
            "labels",
        )
        labels = after.select("node", "component")
        if after.where("changed").isEmpty():
            return labels
