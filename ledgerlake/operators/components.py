"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of the component of every node: ``node, component``.

    ``edges`` has ``a`` and ``b``, of one type; both ends of every edge are nodes,
    and an edge from a node to itself adds the node alone. In each round every node
    takes the smallest label among its neighbours, and then the label of its label,
    so labels travel twice as far each round and the rounds grow with the logarithm
    of the longest path. Rounds end when no label changes. The labels of each round
    are checkpointed to the shared folder; only a yes or no reaches the driver.
    """
    context = edges.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(edges.sparkSession) + "/checkpoints")
    edges = edges.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL")
    both = edges.union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        offers = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        nearest = labels.union(offers).groupBy("node").agg(F.min("component").alias("component"))
        nearest = nearest.checkpoint()
        further = nearest.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = (
            nearest.join(further, "component").select("node", F.least("component", "further").alias("component")).checkpoint()
        )
        old = labels.withColumnRenamed("component", "old")
        changed = not jumped.join(old, "node").filter(F.col("component") != F.col("old")).isEmpty()
        labels = jumped
        if not changed:
            return labels
