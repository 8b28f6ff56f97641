"""Connected components over shared keys.

Records are linked when they share a key (a tax number, an installation,
a subscriber).  Instead of emitting every pair of records within a key -
quadratic in a hot key - the graph is kept bipartite: record -> key
memberships.  Each round propagates the smallest record id through keys
(a grouped ``min``, pre-aggregated map-side) and then shortcuts labels
(label of the label), so chains collapse in few rounds.  Labels are
checkpointed to the shared checkpoint folder each round, which cuts the
lineage and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.sources.sinks import checkpoint_root


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Smallest node id reachable from each node.

    ``nodes`` has a ``node`` column; ``memberships`` has ``node`` and ``key``
    (a node belongs to a key; nodes sharing a key are linked).  Returns
    ``node``, ``component``.  Rounds repeat until no label changes, so the
    result is exact whatever the diameter of the graph.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    edges = memberships.select("node", "key").where(F.col("key").isNotNull()).distinct()
    edges = edges.checkpoint()
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint()
    while True:
        key_label = (edges.join(labels, "node")
                     .groupBy("key").agg(F.min("label").alias("key_label")))
        reached = (edges.join(key_label, "key")
                   .groupBy("node").agg(F.min("key_label").alias("reached")))
        step = (labels.join(reached, "node", "left")
                .select("node", F.least("label", F.coalesce("reached", "label")).alias("label")))
        target = step.select(F.col("node").alias("t_node"), F.col("label").alias("t_label"))
        jumped = (step.join(target, step["label"] == target["t_node"], "left")
                  .select("node", F.least("label", F.coalesce("t_label", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def with_component_size(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")
