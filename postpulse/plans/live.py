"""Stateful streaming jobs, run by replaying the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans import inputs
from postpulse.scratch import new_scratch_path
from postpulse.streaming.archive import DeletionMatcher, DuplicateFilter
from postpulse.streaming.live import (
    AuthorMood,
    AuthorSessions,
    HashtagLeaderboard,
    SentimentWindows,
)


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deliveries against those received in the previous 24 hours."""
    job = DuplicateFilter(spark, new_scratch_path(spark, "first-deliveries"))
    inputs.replay_into(job, data_dir, "posts")
    return job.passed()


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by language over one-hour windows that slide every 15 minutes."""
    job = SentimentWindows(
        spark, new_scratch_path(spark, "windows"), inputs.dictionary(spark, data_dir)
    )
    inputs.replay_into(job, data_dir, "posts")
    return job.windows()


def stream_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top 10 hashtags per hour."""
    job = HashtagLeaderboard(spark, new_scratch_path(spark, "leaderboard"))
    inputs.replay_into(job, data_dir, "raw_messages")
    return job.leaderboard()


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize posts by author. Late-arriving posts may extend or merge sessions."""
    job = AuthorSessions(spark, new_scratch_path(spark, "sessions"))
    inputs.replay_into(job, data_dir, "posts")
    return job.sessions()


def stream_author_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each author's smoothed sentiment score and streaks of negative posts."""
    job = AuthorMood(
        spark, new_scratch_path(spark, "mood"), inputs.dictionary(spark, data_dir)
    )
    inputs.replay_into(job, data_dir, "posts")
    return job.moods()


def stream_deletion_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match deletion notices to their posts to measure the lifetime of deleted posts."""
    job = DeletionMatcher(spark, new_scratch_path(spark, "deletions"))
    inputs.replay_into(
        job, data_dir, "posts", "notices", combine=DeletionMatcher.events
    )
    return job.matches()
