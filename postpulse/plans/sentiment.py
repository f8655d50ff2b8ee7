"""Post-level sentiment scores and aggregates by period, term, hashtag, account and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import sentiment
from postpulse.plans import inputs
from postpulse.sources.tables import read_table


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment score, valence and arousal of each post."""
    posts = read_table(spark, data_dir, "posts")
    return sentiment.score_posts(posts, inputs.dictionary(spark, data_dir, affect=True))


def negation_aware_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts, inverting the polarity of words that follow a negator."""
    posts = read_table(spark, data_dir, "posts")
    return sentiment.score_posts_with_negation(
        posts, inputs.dictionary(spark, data_dir)
    )


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up post volume and sentiment by hour, by day and overall."""
    posts = read_table(spark, data_dir, "posts")
    return sentiment.aggregate_by_period(
        posts, inputs.dictionary(spark, data_dir, affect=True)
    )


def term_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's daily share of voice and sentiment."""
    return sentiment.aggregate_by_term_and_day(
        read_table(spark, data_dir, "posts"),
        inputs.dictionary(spark, data_dir),
        inputs.terms(spark, data_dir),
    )


def sentiment_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a term's share of negative posts spikes above its 24-hour baseline."""
    return sentiment.detect_sentiment_shifts(
        read_table(spark, data_dir, "posts"),
        inputs.dictionary(spark, data_dir),
        inputs.terms(spark, data_dir),
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment and polarization for each hashtag."""
    posts = read_table(spark, data_dir, "posts")
    return sentiment.aggregate_by_hashtag(posts, inputs.dictionary(spark, data_dir))


def account_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment of each account's own posts with that of posts mentioning it."""
    posts = read_table(spark, data_dir, "posts")
    return sentiment.aggregate_by_account(posts, inputs.dictionary(spark, data_dir))


def geo_sentiment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment on a one-degree latitude/longitude grid."""
    posts = read_table(spark, data_dir, "posts")
    return sentiment.aggregate_by_grid_cell(posts, inputs.dictionary(spark, data_dir))


def affect_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valence and arousal by hour of day in the author's local time."""
    return sentiment.aggregate_affect_by_local_hour(
        read_table(spark, data_dir, "posts"),
        inputs.dictionary(spark, data_dir, polarity=False, affect=True),
    )
