"""Queries that analyze author activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import authors
from postpulse.plans import inputs
from postpulse.sources.tables import read_table


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each author's screen name, name and location."""
    return authors.build_profile_history(read_table(spark, data_dir, "posts"))


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's daily follower count and day-over-day change."""
    return authors.compute_follower_growth(read_table(spark, data_dir, "posts"))


def coordinated_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which several accounts post the same message."""
    return authors.detect_coordinated_bursts(read_table(spark, data_dir, "posts"))


def repost_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reposts to their original posts and compute the reach of each original."""
    return authors.compute_repost_reach(read_table(spark, data_dir, "posts"))


def automation_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting regularity and duplicate content metrics for each active author."""
    return authors.compute_automation_signals(read_table(spark, data_dir, "posts"))


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily author retention per tracked term, with cohorts based on date of first use."""
    posts = read_table(spark, data_dir, "posts")
    return authors.compute_cohort_retention(posts, inputs.terms(spark, data_dir))


def mention_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether and how quickly mentioned accounts respond."""
    return authors.compute_response_times(read_table(spark, data_dir, "posts"))
