"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from nightledger.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Edges point from a ``node`` to a smaller ``target``. Each iteration takes a node's smallest
    target as its parent, points the node at its grandparent (pointer jumping) and rewires its other
    edges to their endpoints' parents. The edge count never grows, and a chain converges in O(log n)
    iterations. Join inputs are materialized so Spark can split partitions skewed by a hot root.
    """
    parent, target = col("parent"), col("target")
    new_target = coalesce("target_parent", target)
    new_source = when(target == parent, col("node")).otherwise(parent)
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min(target).alias("parent")))
        observation = Observation()
        edges = materialize(
            edges.join(parents, "node")
            .join(parents.toDF("target", "target_parent"), "target", "left")
            .select(
                greatest(new_source, new_target).alias("node"),
                least(new_source, new_target).alias("target"),
                ((target != parent) | (target != new_target)).alias("moved"),
            )
            .filter(col("node") != target)
            .groupBy("node", "target")
            .agg(F.max("moved").alias("moved"))
            .observe(observation, count_if("moved").alias("moved"))
        )
        if not observation.get["moved"]:
            return parents.toDF("node", "root")
