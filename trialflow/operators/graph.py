"""Connected components of a bipartite node-to-key graph, without emitting pairs.

Two nodes are connected when they share a key (two sponsors sharing a trial, two
condition strings sharing a normalised form).  Listing all node pairs per key
would be quadratic in the largest key, so labels are propagated over the
node-key links instead: each key takes the smallest label of its nodes, each node
the smallest label of its keys, and labels are then shortcut through the label of
the label (pointer jumping) so long chains collapse in few rounds.
Every step is a grouped ``min`` (map-side partial aggregation absorbs hot keys)
or an equi-join, and each round's labels are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.session import checkpoint_root


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)`` with ``component`` the smallest node id of its component.

    ``nodes`` has a column ``node`` (orderable ids); ``links`` has ``node`` and
    ``key``.  A node without links is a component of its own.  Rounds run until no
    label changes, however long the longest chain is.
    """
    checkpoint_root(nodes.sparkSession)
    edges = links.select("node", "key").distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        node_min = edges.join(key_min, "key").groupBy("node").agg(F.min("key_label").alias("near"))
        # A node also passes its new label on to the node its old label names, which
        # hooks whole trees onto one another instead of moving labels edge by edge.
        hooks = (
            labels.join(node_min, "node").where("near < label")
            .groupBy(F.col("label").alias("node")).agg(F.min("near").alias("hook"))
        )
        hopped = labels.join(node_min, "node", "left").join(hooks, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near", "hook").alias("label")
        ).checkpoint()
        parents = hopped.select(F.col("node").alias("label"), F.col("label").alias("above"))
        jumped = hopped.join(parents, "label", "left").select(
            "node", "old", F.least("label", "above").alias("label")
        ).checkpoint()
        if jumped.where("label <> old").isEmpty():
            return jumped.select("node", F.col("label").alias("component"))
        labels = jumped.select("node", "label")


def sponsor_collaboration_components(sponsors: DataFrame, trial_sponsors: DataFrame) -> DataFrame:
    """Sponsors grouped into networks that share trials, in any role."""
    comp = connected_components(
        sponsors.select(F.col("sponsor_id").alias("node")),
        trial_sponsors.select(F.col("sponsor_id").alias("node"), F.col("nct_id").alias("key")),
    )
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("sponsor_id"), F.col("component").alias("component_id"), "component_size"
    )
