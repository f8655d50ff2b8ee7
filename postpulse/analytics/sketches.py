"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.posts import posted_at, tags
from postpulse.functions.text import clean_words
from postpulse.functions.times import utc_date
from postpulse.operators.deliveries import deduplicate_dated_posts, deduplicate_posts
from postpulse.operators.matching import match_terms
from postpulse.operators.ordering import number_rows
from postpulse.operators.words import explode_words
from postpulse.scratch import materialize

# 2^14 buckets or hashes give distinct counts a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# The error in frequent-item counts is at most about total / (MAX_TRACKED_WORDS / 3).
MAX_TRACKED_WORDS = 10_000
# A percentile's rank error is at most count / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def build_daily_reach_sketches(posts: DataFrame) -> DataFrame:
    """Return the exact post count and a HyperLogLog sketch of authors per tag and date."""
    return (
        deduplicate_dated_posts(posts, "user_id", tags=tags())
        .filter(F.isnotnull("user_id"))
        .withColumn("tag", F.explode("tags"))
        .groupBy("tag", utc_date("posted_at").alias("dt"))
        .agg(
            F.count("*").alias("posts"),
            F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("authors"),
        )
    )


def estimate_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge sketches into post counts and distinct author estimates per tag, daily and overall."""
    merged = daily_sketches.groupingSets([["tag", "dt"], ["tag"]], "tag", "dt").agg(
        F.sum("posts").alias("posts"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors_estimate"),
    )
    return merged.select("tag", _period_label(), "posts", "authors_estimate")


def find_frequent_words(
    posts: DataFrame,
    stop_words: DataFrame,
    min_support: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find words whose relative frequency exceeds `min_support` for each arrival date.

    Counts are approximate, so words up to `tolerance` below `min_support` may also be returned.
    """
    threshold = min_support - tolerance / 2
    max_candidates = int(1 / (min_support - tolerance)) + 1
    max_items_tracked = max(MAX_TRACKED_WORDS, int(10 / tolerance))
    top_k = F.call_function(
        "approx_top_k",
        F.col("palavra"),
        F.lit(max_candidates),
        F.lit(max_items_tracked),
    )
    dated_texts = posts.select(utc_date("received_at").alias("dt"), "text")
    return (
        explode_words(dated_texts, clean_words(F.col("text")), stop_words)
        .groupBy("dt")
        .agg(F.count("*").alias("total_words"), top_k.alias("leaders"))
        .select("dt", "total_words", F.inline("leaders").alias("palavra", "estimate"))
        .filter(F.col("estimate") >= F.col("total_words") * threshold)
        .select("dt", "palavra", "total_words", "estimate")
    )


def compute_latency_percentiles(posts: DataFrame) -> DataFrame:
    """Estimate percentiles of posting-to-arrival latency, per arrival date and overall."""
    latency_ms = F.unix_millis("received_at") - F.unix_millis(posted_at())
    latencies = posts.select(
        utc_date("received_at").alias("dt"), latency_ms.alias("delay")
    )
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    estimates = F.percentile_approx(
        "delay", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    summary = latencies.rollup("dt").agg(
        F.count("delay").alias("deliveries"),
        F.min("delay").alias("min_ms"),
        F.max("delay").alias("max_ms"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )
    return (
        summary.filter(F.col("deliveries") > 0).select(_period_label(), "*").drop("dt")
    )


def estimate_audience_overlap(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the author sets for each pair of tracked terms.

    Each term's authors are aggregated into one theta sketch first, so the cost of the self-join
    depends only on the number of terms, not on the number of posts or authors.
    """
    authored_posts = deduplicate_posts(posts, "user_id", "text").filter(
        F.isnotnull("user_id")
    )
    sketches = materialize(
        match_terms(authored_posts, terms)
        .groupBy("term")
        .agg(F.theta_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("audience"))
    )
    numbered = number_rows(sketches, ["term"], "number").select(
        "number", "term", "audience"
    )
    term_pairs = (
        numbered.filter("number > 0")
        .toDF("number_b", "term_b", "b")
        .repartition(posts.sparkSession.sparkContext.defaultParallelism)
        .withColumn("number_a", F.explode(F.sequence(F.lit(0), F.col("number_b") - 1)))
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", HLL_LG_CONFIG_K))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return term_pairs.join(numbered.toDF("number_a", "term_a", "a"), "number_a").select(
        "term_a",
        "term_b",
        union_size.alias("either_estimate"),
        F.least(intersection_size, union_size).alias("both_estimate"),
    )


def _period_label() -> Column:
    return F.coalesce(F.col("dt").cast("string"), F.lit("all")).alias("period")
