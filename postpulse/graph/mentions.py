"""Mention graph analytics: influence, components, distances, k-cores and hashtag cascades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.posts import mentioned_accounts
from postpulse.graph import algorithms
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.pairs import extract_tag_lists
from postpulse.scratch import Scratch, materialize


def build_mention_edges(posts: DataFrame) -> DataFrame:
    """Build an edge from each author to each other account they mention, weighted by post count."""
    return (
        deduplicate_posts(
            posts, author=F.col("user.id"), mentioned=mentioned_accounts()
        )
        .select(F.col("author").alias("source"), F.explode("mentioned").alias("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def compute_influence(posts: DataFrame) -> DataFrame:
    """Compute each account's PageRank and the number of accounts and posts that mention it."""
    edges = materialize(build_mention_edges(posts))
    mention_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("mentioned_by"), F.sum("weight").alias("mentions")
    )
    ranks = algorithms.page_rank(edges).join(
        algorithms.disable_broadcast(mention_counts), "node", "left"
    )
    return ranks.fillna(0).toDF("account_id", "influence", "mentioned_by", "mentions")


def find_account_components(posts: DataFrame) -> DataFrame:
    """Find each account's connected component (labelled by its smallest account) and its size."""
    members = algorithms.connected_components(build_mention_edges(posts))
    sizes = materialize(members.groupBy("component").count())
    members_with_size = members.join(sizes, "component").select(
        "node", "component", "count"
    )
    return members_with_size.toDF("account_id", "component_id", "component_size")


def compute_distances_to_followed(
    posts: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Count the hops in the mention graph from each account to the nearest followed account."""
    followed = subscriptions.select(F.explode("follow")).dropna()
    nearest = algorithms.find_nearest_seeds(build_mention_edges(posts), followed)
    return nearest.toDF("account_id", "hops", "nearest_followed")


def compute_account_cores(posts: DataFrame) -> DataFrame:
    """Compute each account's degree and core number; a high core indicates a dense subgraph."""
    return algorithms.compute_core_numbers(build_mention_edges(posts)).toDF(
        "account_id", "degree", "core"
    )


def build_hashtag_cascades(posts: DataFrame) -> DataFrame:
    """Build hashtag adoption trees, with each account's parent, root, depth and cascade size.

    The parent is the author of the first post with the tag that mentioned the account before the
    account first used it.
    """
    with Scratch() as scratch:
        tagged_posts = extract_tag_lists(
            posts, author=F.col("user.id"), mentioned=mentioned_accounts()
        )
        participants = F.array_append(
            F.coalesce("mentioned", F.array()), F.col("author")
        )
        is_author = F.col("account_id") == F.col("author")
        exposure_id = F.min(F.when(~is_author, F.col("id")))
        adoption_id = F.min(F.when(is_author, F.col("id")))
        exposed_by = F.min_by("author", F.when(~is_author, F.col("id")))
        adoptions = scratch.materialize(
            tagged_posts.filter(F.isnotnull("author"))
            .withColumn("tag", F.explode("tags"))
            .withColumn("account_id", F.explode(participants))
            .groupBy("tag", "account_id")
            .agg(
                adoption_id.alias("adoption_id"),
                F.when(exposure_id < adoption_id, exposed_by).alias("parent_id"),
            )
            .filter(F.isnotnull("adoption_id"))
        )
        node = F.struct("tag", "account_id")
        parent = F.when(
            F.isnotnull("parent_id"), node.withField("account_id", F.col("parent_id"))
        )
        forest = adoptions.select(node.alias("node"), parent.alias("parent"))
        trees = algorithms.find_roots(forest, scratch).select(
            "node.*", F.col("root.account_id").alias("root_id"), "depth"
        )
        sizes = scratch.materialize(
            trees.groupBy("tag", "root_id").agg(F.count("*").alias("cascade_size"))
        )
        cascades = adoptions.join(trees, ["tag", "account_id"]).join(
            sizes, ["tag", "root_id"]
        )
        return materialize(
            cascades.select(*adoptions.columns, "root_id", "depth", "cascade_size")
        )
