"""Connected components by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label every node of an undirected graph with the smallest node id it
    can reach; returns ``node``, ``component``.

    A node's label always names a node of its own component.  In each round a
    node learns the smallest label among its neighbours, passes it on to the
    node its old label names (so whole groups merge at once), and then takes
    over the label of the node it points to.  Rounds repeat until no label
    changes; their number grows with the logarithm of the longest path, not
    with its length.  Every round ends in a reliable checkpoint, so lineage
    stays short and a lost executor costs one round.

    Nodes that appear only in an edge to themselves keep their own id; edges
    with a null end are ignored; an empty edge list gives an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).dropna()
    both = pairs.union(pairs.select("v", "u")).distinct().checkpoint()
    labels = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low")) \
        .select("node", F.least("node", "low").alias("label"))
    while True:
        near = both.join(labels.select(F.col("node").alias("v"), "label"), "v") \
            .groupBy(F.col("u").alias("node")).agg(F.min("label").alias("low"))
        seen = labels.join(near, "node").select("node", "label", F.least("label", "low").alias("low"))
        told = seen.select("node", "low", F.col("label").alias("old")) \
            .unionByName(seen.select(F.col("label").alias("node"), "low"), allowMissingColumns=True)
        hooked = told.groupBy("node").agg(F.min("low").alias("label"), F.max("old").alias("old"))
        target = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = hooked.join(target, "label").select("node", F.col("next").alias("label"), "old").checkpoint()
        if labels.where("label <> old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label the nodes of a two-sided graph with the smallest ``right`` id of
    their component.

    A left node links all its neighbours to the smallest of them, and only the
    right side is searched for components; each left node then takes the label
    of that neighbour.  So choose the smaller side as ``right``.  The two sides
    may share ids.  Returns (left labels, right labels) with columns
    ``node_id``, ``label``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).dropna().distinct().checkpoint()
    hubs = pairs.groupBy("l").agg(F.min("r").alias("hub"))
    found = connected_components(pairs.join(hubs, "l").select("hub", "r").distinct(), "hub", "r")
    return (hubs.join(found, F.col("hub") == F.col("node")).select(F.col("l").alias("node_id"), F.col("component").alias("label")),
            found.select(F.col("node").alias("node_id"), F.col("component").alias("label")))
