"""Iterative graph jobs: connected components and management-tree walks.

Both run as a short loop of DataFrame joins and aggregations. Each pass is
checkpointed to the shared checkpoint folder, so the lineage stays short
and a lost executor only repeats the current pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sparkferry.session import checkpoint, release_shuffles


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Connected components of nodes linked through shared keys.

    ``memberships`` holds one row per (node, key): two nodes are linked when
    they share a key, and links are followed transitively. The result has one
    row per node that shares at least one key with another node:
    ``node`` and ``component``, the smallest node id of its component.

    No pairs of nodes are ever built. Keys act as hub vertices of a
    bipartite graph, and each pass takes per key the smallest label of its
    nodes, then per node the smallest label of its keys (both aggregations
    combine map-side, so a key shared by a huge group is not a hot spot).
    After each pass every node also takes the label of its label (labels
    are node ids), which shortcuts long chains, so the number of passes
    grows roughly with the logarithm of a component's diameter, not with its
    size. The loop ends when no label changes, measured while each pass is
    checkpointed.
    """
    m = (memberships.select(F.col(node).alias("node"), F.col(key).alias("key"))
                    .where(F.col("node").isNotNull() & F.col("key").isNotNull())
                    .distinct())
    shared = m.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("key")
    edges = checkpoint(m.join(shared, "key", "left_semi"))
    labels, total = _checkpoint_with_total(edges.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        key_min = (edges.join(labels, "node")
                        .groupBy("key").agg(F.min("label").alias("klabel")))
        new = (edges.join(key_min, "key")
                    .groupBy("node").agg(F.min("klabel").alias("label")))
        hop = new.select(F.col("node").alias("_via"), F.col("label").alias("_hop"))
        new = (new.join(hop, new["label"] == hop["_via"], "left")
                  .select("node", F.least("label", F.coalesce("_hop", "label")).alias("label")))
        labels, new_total = _checkpoint_with_total(new)
        if new_total == total:
            break
        total = new_total
        release_shuffles(edges.sparkSession)
    return labels.select("node", F.col("label").alias("component"))


def _checkpoint_with_total(labels: DataFrame) -> tuple[DataFrame, object]:
    """Checkpoint ``labels`` and measure the sum of all labels in the same job.

    Labels only ever decrease, so a pass changed nothing exactly when the
    sum is unchanged; no separate comparison job is needed.
    """
    obs = Observation("label_total")
    observed = labels.observe(obs, F.sum(F.col("label").cast("decimal(38,0)")).alias("total"))
    return checkpoint(observed), obs.get["total"]


def ancestor_closure(edges: DataFrame, child: str, parent: str) -> DataFrame:
    """All (descendant, ancestor, distance) pairs of a forest given as child → parent.

    ``distance`` is 1 for the direct parent. The walk goes one level per
    pass, so passes equal the height of the tree. A cycle raises
    ``ValueError`` instead of looping.
    """
    e = (edges.select(F.col(child).alias("c"), F.col(parent).alias("p"))
              .where(F.col("p").isNotNull()))
    e = checkpoint(e)
    n_nodes = e.count()
    frontier = e.select(F.col("c").alias("descendant"), F.col("p").alias("ancestor"), F.lit(1).alias("distance"))
    frontier = checkpoint(frontier)
    parts = [frontier]
    depth = 1
    while frontier.limit(1).count() > 0:
        if frontier.where(F.col("descendant") == F.col("ancestor")).limit(1).count() > 0 or depth > n_nodes + 1:
            raise ValueError("the parent relation has a cycle")
        frontier = (frontier.join(e, frontier["ancestor"] == e["c"])
                            .select("descendant", F.col("p").alias("ancestor"),
                                    (F.col("distance") + 1).alias("distance")))
        frontier = checkpoint(frontier)
        parts.append(frontier)
        depth += 1
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
