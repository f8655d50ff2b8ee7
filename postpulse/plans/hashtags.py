"""Queries for hashtag trends, co-occurrence, keywords and lifecycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import hashtags
from postpulse.sources.tables import read_table


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top trending hashtags for each hour."""
    return hashtags.find_trending_hashtags(read_table(spark, data_dir, "posts"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and association metrics for hashtag pairs."""
    return hashtags.compute_cooccurrence(read_table(spark, data_dir, "posts"))


def hashtag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top ten keywords for each hashtag, ranked by TF-IDF."""
    posts = read_table(spark, data_dir, "posts")
    return hashtags.extract_keywords(posts, read_table(spark, data_dir, "stop_words"))


def hashtag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's first author, peak hour and active duration."""
    return hashtags.compute_lifecycle_stats(read_table(spark, data_dir, "posts"))
