"""Hashtag recommendations: predict which new tags an author will use next."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.times import start_of_day
from postpulse.models.mixture import TopicMixture, hash_words
from postpulse.operators.joins import join_evenly
from postpulse.operators.ordering import Timeline, top_per_group
from postpulse.operators.pairs import extract_tag_lists
from postpulse.scratch import Scratch, materialize

# Sentinel ID for the ranking across all authors. Topic IDs start at 0.
_GLOBAL_TOPIC_ID = -1
_TAGS_PER_BAG = 1_000


def recommend_tags(
    posts: DataFrame, cutoff: date, top_k: int = 5, num_topics: int = 20, seed: int = 1
) -> DataFrame:
    """Recommend `top_k` new tags per author, from those similar authors used before `cutoff`.

    Authors are clustered into topics by the tags they use. Tags are ranked by popularity within
    each topic, with the global ranking as a fallback. For an author who has used n tags, the best
    new ones are within the top n + `top_k` ranks. This avoids computing tag pairs or scoring every
    tag for every author.
    """
    train_posts = posts.filter(F.col("received_at") < start_of_day(cutoff))
    tag_lists = extract_tag_lists(train_posts, "user_id").filter(F.isnotnull("user_id"))
    author_tags = materialize(
        tag_lists.select("user_id", F.explode("tags").alias("tag")).distinct()
    )
    ranking_ids = F.explode(F.array("theme", F.lit(_GLOBAL_TOPIC_ID)))
    memberships = _assign_author_topics(author_tags, num_topics, seed).withColumn(
        "chart", ranking_ids
    )

    popularity_desc = (-F.count("*")).alias("order")
    tag_popularity = (
        author_tags.join(memberships, "user_id")
        .groupBy("chart", "tag")
        .agg(popularity_desc)
    )
    rankings = Timeline.of(
        tag_popularity, ["chart"], ["order", "tag"]
    ).with_running_sum("place", F.lit(1))
    candidate_ranks = memberships.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("used") + top_k))
    )
    candidates = (
        join_evenly(candidate_ranks, materialize(rankings.rows), ["chart", "place"])
        .join(author_tags, ["user_id", "tag"], "left_anti")
        .groupBy("user_id", "tag")
        .agg(
            F.min(F.struct(F.col("chart") == _GLOBAL_TOPIC_ID, "place")).alias(
                "priority"
            )
        )
    )
    recommendations = top_per_group(candidates, ["user_id"], ["priority"], top_k)
    return recommendations.select("user_id", "rank", "tag")


def _assign_author_topics(
    author_tags: DataFrame, num_topics: int, seed: int
) -> DataFrame:
    """Return each author's tag count (`used`) and assigned topic (`theme`).

    Very large tag sets are hashed into several bags, and the author is assigned the most common
    topic across those bags.
    """
    with Scratch() as scratch:
        tag_counts = scratch.materialize(
            author_tags.groupBy("user_id").agg(F.count("*").alias("used"))
        )
        bag_id = F.pmod(F.xxhash64("tag"), F.ceil(F.col("used") / _TAGS_PER_BAG)).alias(
            "bag"
        )
        bags = scratch.materialize(
            join_evenly(author_tags, tag_counts, ["user_id"])
            .groupBy("user_id", "used", bag_id)
            .agg(hash_words(F.collect_list("tag")).alias("features"))
        )
        topic = TopicMixture.fit(bags, num_topics, seed).topic_of(F.col("features"))
        by_author = bags.withColumn("theme", topic).groupBy("user_id", "used")
        return materialize(
            by_author.agg(F.mode("theme", deterministic=True).alias("theme"))
        )
