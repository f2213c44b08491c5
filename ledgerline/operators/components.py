"""Connected components of linked nodes, without a bound on rounds or group sizes.

Every node carries a label, at first the least node it is linked to. In each round a node takes
the least label among its neighbours and hands its new label on to the node that its old label
names, so that labels travel along whole chains at once: a chain of 100,000 nodes settles in
under 20 rounds. Then it looks up the label of its label. Rounds end when no label changes.
Each round's labels are checkpointed to the shared folder, so the lineage stays one round long
and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import shared_dir


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (``a``, ``b``; either direction, no nulls).

    ``component`` is the least node reachable. Repeated links and links of a node to itself do
    no harm; an empty ``links`` gives an empty result.
    """
    shared_dir(links.sparkSession)
    ends = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select(
        "node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        offers = ends.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(
            F.min("label").alias("offer"))
        offered = labels.join(offers, F.col("node") == F.col("a")).select(
            "node", "label", F.least("label", "offer").alias("new"))
        lowered = F.col("new") < F.col("label")
        handed_on = offered.select(
            F.explode(F.array(
                F.struct("node", F.col("new").alias("label"), lowered.alias("lowered")),
                F.struct(F.col("label").alias("node"), F.col("new").alias("label"),
                         lowered.alias("lowered")),
            )).alias("x")
        ).groupBy("x.node").agg(F.min("x.label").alias("label"), F.max("x.lowered").alias("lowered"))
        step = handed_on.checkpoint()
        hop = step.select(F.col("node").alias("at"), F.col("label").alias("hop"))
        labels = step.join(hop, F.col("label") == F.col("at")).select("node", "hop", "lowered")
        labels = labels.withColumnRenamed("hop", "label").checkpoint()
        if not labels.filter("lowered").take(1):
            return labels.select("node", F.col("label").alias("component"))


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """(node, component): each node labelled with the least node of its component.

    ``nodes`` has one column ``node``; ``memberships`` has ``group`` and ``node``, and all nodes
    of one group are connected. Each member is linked to its group's least node, so a group adds
    one link per member, not one per pair. Nodes in no group are their own component.
    """
    least = memberships.groupBy("group").agg(F.min("node").alias("b"))
    links = memberships.select("group", F.col("node").alias("a")).join(least, "group")
    found = linked_components(links.filter("a != b"))
    return nodes.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
