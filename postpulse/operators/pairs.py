"""Hashtag co-occurrence counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import digest
from postpulse.functions.posts import tags
from postpulse.operators.deliveries import deduplicate_posts

LONG_LIST_THRESHOLD = 64


def extract_tag_lists(
    posts: DataFrame, *passthrough_cols: str, **derived_cols: Column
) -> DataFrame:
    """Return deduplicated posts that have at least one hashtag, with their `tags` array."""
    is_tagged = F.array_max("entities.hashtags.text") != ""
    return deduplicate_posts(
        posts, *passthrough_cols, only=is_tagged, tags=tags(), **derived_cols
    )


def count_tag_sets(tagged_posts: DataFrame) -> DataFrame:
    """Count `posts` for each distinct, sorted `tags` array.

    This pre-aggregation collapses a campaign that repeats the same tag set into a single row.
    """
    return tagged_posts.groupBy(F.sort_array("tags").alias("tags")).agg(
        F.count("*").alias("posts")
    )


def prune_rare_tags(
    tag_sets: DataFrame,
    frequent_tags: DataFrame,
    size_threshold: int = LONG_LIST_THRESHOLD,
) -> DataFrame:
    """Filter arrays longer than `size_threshold` to the `tag` values in `frequent_tags`.

    A pair cannot be more frequent than either of its tags. When only frequent pairs are needed,
    this avoids generating pairs for spam posts with thousands of one-off tags.
    """
    is_long = F.size("tags") > size_threshold
    pruned_sets = (
        tag_sets.filter(is_long)
        .withColumn("digest", digest(F.to_json("tags")))
        .select("digest", "posts", F.explode("tags").alias("tag"))
        .join(frequent_tags, "tag", "left_semi")
        .groupBy("digest", "posts")
        .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    )
    return tag_sets.filter(~is_long).union(pruned_sets.select("tags", "posts"))


def count_tag_pairs(
    tag_sets: DataFrame, size_threshold: int = LONG_LIST_THRESHOLD
) -> DataFrame:
    """Count the `posts` containing each pair of tags, where `tag_a` sorts before `tag_b`.

    Pairs are generated within each array and partially aggregated before the shuffle, which avoids
    a skewed join on popular tags. The few arrays longer than `size_threshold` are salted into
    sqrt(length) copies and repartitioned, and each copy generates a subset of the pairs.
    """
    size = F.size("tags")
    num_salts = F.col("shares")
    position = F.col("place")
    one = F.lit(1)
    unsalted_sets = tag_sets.filter(size.between(2, size_threshold)).withColumns(
        {"shares": one, "share": one}
    )
    salted_sets = (
        tag_sets.filter(size > max(size_threshold, 1))
        .withColumn("shares", F.sqrt(size).cast("int"))
        .withColumn("share", F.explode(F.sequence(one, num_salts)))
        .repartition(tag_sets.sparkSession.sparkContext.defaultParallelism)
    )
    return (
        unsalted_sets.unionByName(salted_sets)
        .withColumn("place", F.explode(F.sequence("share", size - 1, num_salts)))
        .withColumn("tag_a", F.element_at("tags", position))
        .select(
            "posts",
            "tag_a",
            F.explode(F.slice("tags", position + 1, size)).alias("tag_b"),
        )
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("posts").alias("posts"))
    )
