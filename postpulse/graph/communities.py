"""Hashtag community detection using the Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.graph.algorithms import relabel_edges
from postpulse.operators.pairs import count_tag_pairs, count_tag_sets
from postpulse.scratch import Scratch, materialize

MIN_GAIN = 0.01

# Skip one in this many nodes per iteration, so that neighbours do not keep swapping communities.
_NODE_SKIP_MODULUS = 4


def detect_hashtag_communities(
    tagged_posts: DataFrame, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return the total edge weight and community of every tag that co-occurs with another.

    `tagged_posts` has one row per post, with its `tags`.
    """
    both_directions = F.stack(F.lit(2), "tag_a", "tag_b", "tag_b", "tag_a").alias(
        "source", "target"
    )
    with Scratch() as scratch:
        pairs = count_tag_pairs(scratch.materialize(count_tag_sets(tagged_posts)))
        edges = scratch.materialize(
            pairs.select(both_directions, F.col("posts").alias("weight"))
        )
        return louvain(edges, min_gain).toDF("tag", "strength", "community")


def louvain(edges: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return each `node`, its `strength` and its `community`, labelled by its smallest node.

    `edges` lists every edge in both directions with an integer `weight`. Nodes move between
    neighbouring communities until modularity improves by less than `min_gain`; the communities then
    become the nodes of a smaller graph. Ties are broken by value and nodes are skipped by hash, so
    the result does not depend on partitioning.
    """
    with Scratch() as scratch:
        graph = edges
        (total_weight,) = edges.agg(F.zeroifnull(F.sum("weight"))).first()
        members, gain = _move_nodes(graph, total_weight, min_gain, scratch)
        level = members
        while gain >= min_gain:
            relabelled = relabel_edges(graph, level.select("node", "community"))
            contracted = relabelled.groupBy("source", "target").agg(
                F.sum("weight").alias("weight")
            )
            graph = scratch.supersede(graph, contracted)
            level, gain = _move_nodes(graph, total_weight, min_gain, scratch)
            parent_communities = level.select("node", "community").toDF(
                "community", "wider"
            )
            members = members.join(parent_communities, "community").select(
                "node", "strength", F.col("wider").alias("community")
            )
        labels = scratch.materialize(
            members.groupBy("community").agg(F.min("node").alias("name"))
        )
        labelled = members.join(labels, "community").select("node", "strength", "name")
        return materialize(labelled.toDF("node", "strength", "community"))


def _move_nodes(
    graph: DataFrame, total_weight: int, min_gain: float, scratch: Scratch
) -> tuple[DataFrame, float]:
    """Run local moves from singletons and return the best assignment and its modularity gain."""
    strengths = graph.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    members = scratch.materialize(strengths.withColumn("community", F.col("node")))
    history: list[tuple[float, DataFrame]] = []
    for iteration in count():
        moves = scratch.materialize(
            _evaluate_moves(graph, members, total_weight, iteration, scratch)
        )
        squared_volume_expr = F.sum(
            F.col("strength").cast("decimal(18, 0)") * F.col("own_volume")
        )
        internal_weight, squared_volume_sum, num_moves = moves.agg(
            F.sum("inside"),
            squared_volume_expr,
            F.count_if(F.col("best") != F.col("community")),
        ).first()
        if internal_weight is None:
            return members, 0.0
        history.append(
            (
                internal_weight / total_weight
                - int(squared_volume_sum) / total_weight**2,
                members,
            )
        )
        if not num_moves or (iteration and history[-1][0] - history[-2][0] < min_gain):
            modularity, best_members = max(history, key=lambda entry: entry[0])
            return best_members, modularity - history[0][0]
        members = moves.select("node", "strength", F.col("best").alias("community"))


def _evaluate_moves(
    graph: DataFrame,
    members: DataFrame,
    total_weight: int,
    iteration: int,
    scratch: Scratch,
) -> DataFrame:
    """Compute each node's intra-community weight (`inside`) and its `best` next community."""
    volume = F.sum("strength").alias("volume")
    volumes = scratch.materialize(members.groupBy("community").agg(volume))
    node_stats = members.join(volumes, "community").select(
        "node", "strength", "community", "volume"
    )
    # Add a self-loop to every node so that its current community is always a candidate.
    self_loops = members.select("node", "node", F.lit(0))
    is_self_loop = F.col("source") == F.col("target")
    candidates = (
        graph.union(self_loops)
        .join(node_stats.drop("strength").toDF("target", "option", "volume"), "target")
        .groupBy(F.col("source").alias("node"), "option", "volume")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.when(is_self_loop, 0).otherwise(F.col("weight"))).alias("pull"),
        )
        .join(node_stats.withColumnRenamed("volume", "own_volume"), "node")
    )
    strength = F.col("strength")
    is_current = F.col("option") == F.col("community")
    volume_without_node = F.col("volume") - F.when(is_current, strength).otherwise(0)
    gain = F.col("pull") - strength / total_weight * volume_without_node
    # Two singletons would swap communities instead of merging, so only the smaller one may move.
    is_larger = F.struct("volume", "option") > F.struct("own_volume", "community")
    is_active = F.lit(iteration == 0) | (
        F.pmod(F.xxhash64("node", F.lit(iteration)), _NODE_SKIP_MODULUS) != 0
    )
    is_allowed = is_current | (
        is_active & (is_larger | (F.col("own_volume") > strength))
    )
    return candidates.groupBy("node", "strength", "community", "own_volume").agg(
        F.sum(F.when(is_current, F.col("weight"))).alias("inside"),
        F.max_by(
            "option", F.when(is_allowed, F.struct(gain, is_current, "option"))
        ).alias("best"),
    )
