"""Hashtag analytics: trends, co-occurrence, keywords and lifecycle statistics.

Windows partitioned by tag run on hourly or per-second aggregates instead of individual posts, so
even a tag that appears in a third of all posts does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.expressions import append_null
from postpulse.functions.posts import tags
from postpulse.functions.text import clean_words
from postpulse.functions.times import HOUR, period_index
from postpulse.operators.deliveries import deduplicate_dated_posts
from postpulse.operators.ordering import top_per_group
from postpulse.operators.pairs import (
    count_tag_pairs,
    extract_tag_lists,
    count_tag_sets,
    prune_rare_tags,
)
from postpulse.operators.words import explode_words
from postpulse.scratch import materialize


def find_trending_hashtags(
    posts: DataFrame, baseline_hours: int = 24, min_authors: int = 3, top_n: int = 10
) -> DataFrame:
    """Return each hour's top tags, ranked by author count relative to their trailing mean."""
    hourly = (
        _explode_hashtags(posts)
        .groupBy("tag", "hour")
        .agg(F.count_distinct("user_id").alias("authors"))
    )
    baseline_window = (
        Window.partitionBy("tag").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    authors = F.col("authors")
    baseline_total = F.col("earlier")
    candidates = (
        hourly.withColumn(
            "earlier", F.zeroifnull(F.sum(authors).over(baseline_window))
        ).filter(authors >= min_authors)
        # Use a single division of integers so that equal ratios tie exactly.
        .withColumn(
            "surge", authors * baseline_hours / (baseline_total + baseline_hours)
        )
    )
    return top_per_group(candidates, ["hour"], [F.desc("surge"), "tag"], top_n).select(
        _hour_to_timestamp("hour").alias("hour_start"),
        "rank",
        "tag",
        "authors",
        (baseline_total / baseline_hours).alias("baseline"),
        "surge",
    )


def compute_cooccurrence(posts: DataFrame, min_posts: int = 3) -> DataFrame:
    """Compute Jaccard index and lift for tag pairs that co-occur in at least `min_posts` posts."""
    tag_sets = materialize(count_tag_sets(extract_tag_lists(posts)))
    tag_counts = materialize(
        tag_sets.select(F.explode("tags").alias("tag"), "posts")
        .groupBy("tag")
        .agg(F.sum("posts").alias("posts"))
        .filter(F.col("posts") >= min_posts)
    )
    tagged_post_count = tag_sets.agg(F.sum("posts")).scalar()
    n_ab, n_a, n_b = (
        F.col(name).cast("double") for name in ("posts", "posts_a", "posts_b")
    )
    return (
        count_tag_pairs(prune_rare_tags(tag_sets, tag_counts))
        .filter(F.col("posts") >= min_posts)
        .join(tag_counts.toDF("tag_a", "posts_a"), "tag_a")
        .join(tag_counts.toDF("tag_b", "posts_b"), "tag_b")
        .select("tag_a", "tag_b", "posts", "posts_a", "posts_b")
        .withColumns(
            {
                "jaccard": n_ab / (n_a + n_b - n_ab),
                "lift": n_ab * tagged_post_count / (n_a * n_b),
            }
        )
    )


def extract_keywords(
    posts: DataFrame, stop_words: DataFrame, min_posts: int = 5, top_n: int = 10
) -> DataFrame:
    """Return each tag's top keywords by TF-IDF, treating each tag as a document."""
    # Append a null sentinel word to every post, so that its row holds the tag's total post count.
    words = append_null(F.array_distinct(clean_words(F.col("text"))))
    counts = materialize(
        explode_words(extract_tag_lists(posts, "text"), words, stop_words)
        .withColumn("tag", F.explode("tags"))
        .groupBy("tag", "palavra")
        .agg(F.count("*").alias("posts"))
    )
    frequent_tags = counts.filter(F.isnull("palavra") & (F.col("posts") >= min_posts))
    tag_word_counts = counts.filter(F.isnotnull("palavra")).join(
        frequent_tags, "tag", "left_semi"
    )
    tags_per_word = materialize(
        tag_word_counts.groupBy("palavra").agg(F.count("*").alias("tags"))
    )
    idf = F.ln((frequent_tags.agg(F.count("*")).scalar() + 1) / F.col("tags"))
    weighted = tag_word_counts.join(tags_per_word, "palavra").withColumn(
        "weight", F.col("posts") * idf
    )
    # Weights that differ only by floating-point error should tie.
    ranked = top_per_group(
        weighted, ["tag"], [F.round("weight", 6).desc(), "palavra"], top_n
    )
    return ranked.select("tag", "rank", "palavra", "posts", "weight")


def compute_lifecycle_stats(posts: DataFrame) -> DataFrame:
    """Compute each tag's first author, median post time, peak hour and longest hourly streak."""
    post_sort_key = F.struct("posted_at", "id", "user_id")
    per_second = materialize(
        _explode_hashtags(posts)
        .groupBy("tag", "hour", "posted_at")
        .agg(F.count("*").alias("uses"), F.min(post_sort_key).alias("opening"))
    )
    hourly = per_second.groupBy("tag", "hour").agg(
        F.sum("uses").alias("uses"),
        F.min("opening").alias("opening"),
        F.max("posted_at").alias("last_at"),
    )
    hourly_window = Window.partitionBy("tag").orderBy("hour")
    uses = F.col("uses")
    posts_to_median = F.col("to_half")
    median_rank = F.ceil(F.sum(uses).over(Window.partitionBy("tag")) / 2)
    # Gaps and islands: consecutive hours share a `run` id. `to_half` is the number of posts still
    # needed at the start of the hour to reach half of the tag's total.
    hourly_streaks = hourly.withColumns(
        {
            "run": F.col("hour") - F.row_number().over(hourly_window),
            "to_half": median_rank - (F.sum(uses).over(hourly_window) - uses),
        }
    ).withColumn("run_hours", F.count("*").over(Window.partitionBy("tag", "run")))
    summary = hourly_streaks.groupBy("tag").agg(
        F.sum(uses).alias("posts"),
        F.min("opening").alias("opening"),
        F.max("last_at").alias("last_at"),
        F.max(F.when(posts_to_median > 0, F.col("hour"))).alias("hour"),
        F.min(F.when(posts_to_median > 0, posts_to_median)).alias("to_half"),
        F.min_by("hour", F.struct(-uses, "hour")).alias("peak_hour"),
        F.max(uses).alias("peak_posts"),
        F.max("run_hours").cast("int").alias("longest_run_hours"),
    )
    cumulative_uses = F.sum(uses).over(
        Window.partitionBy("tag", "hour").orderBy("posted_at")
    )
    return (
        per_second.drop("opening")
        .join(summary, ["tag", "hour"])
        .withColumn("reached", cumulative_uses)
        .filter(posts_to_median.between(F.col("reached") - uses + 1, F.col("reached")))
        .select(
            "tag",
            "posts",
            F.col("opening.posted_at").alias("first_at"),
            "last_at",
            F.col("opening.user_id").alias("first_user_id"),
            F.col("posted_at").alias("half_at"),
            _hour_to_timestamp("peak_hour").alias("peak_hour"),
            "peak_posts",
            "longest_run_hours",
        )
    )


def _explode_hashtags(posts: DataFrame) -> DataFrame:
    """Return one row per dated post and `tag`, with `hour` as hours since the Unix epoch."""
    dated_posts = deduplicate_dated_posts(posts, "user_id", tags=tags())
    return dated_posts.withColumn("hour", period_index("posted_at", HOUR)).withColumn(
        "tag", F.explode("tags")
    )


def _hour_to_timestamp(hour_col: str) -> Column:
    return F.timestamp_seconds(F.col(hour_col) * HOUR)
