"""Graph analytics on the mention, hashtag and reply networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.graph import mentions
from postpulse.graph.communities import detect_hashtag_communities
from postpulse.graph.threads import build_threads
from postpulse.operators.pairs import extract_tag_lists
from postpulse.plans import inputs
from postpulse.sources.tables import read_table


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by their influence in the mention graph."""
    return mentions.compute_influence(read_table(spark, data_dir, "posts"))


def mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mention graph."""
    return mentions.find_account_components(read_table(spark, data_dir, "posts"))


def mention_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop distance to the nearest account followed by a subscription."""
    posts = read_table(spark, data_dir, "posts")
    return mentions.compute_distances_to_followed(
        posts, read_table(spark, data_dir, "subscriptions")
    )


def mention_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find densely connected groups of accounts (k-cores) in the mention graph."""
    return mentions.compute_account_cores(read_table(spark, data_dir, "posts"))


def hashtag_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how each hashtag spreads from author to author through mentions."""
    return mentions.build_hashtag_cascades(read_table(spark, data_dir, "posts"))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the hashtag co-occurrence graph."""
    return detect_hashtag_communities(
        extract_tag_lists(read_table(spark, data_dir, "posts"))
    )


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reply threads in depth-first order, with the mean score of each post's descendants."""
    posts = read_table(spark, data_dir, "posts")
    links = read_table(spark, data_dir, "post_links")
    return build_threads(posts, links, inputs.dictionary(spark, data_dir))
