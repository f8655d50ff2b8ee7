"""Approximate aggregations that run in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import sketches
from postpulse.plans import inputs
from postpulse.scratch import new_scratch_path
from postpulse.sinks.folders import write_new_folder
from postpulse.sources.tables import read_table


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hashtag's distinct authors per day and overall, from stored daily sketches."""
    daily_sketches = sketches.build_daily_reach_sketches(
        read_table(spark, data_dir, "posts")
    )
    return sketches.estimate_reach(
        write_new_folder(daily_sketches, new_scratch_path(spark, "reach"), ["dt"])
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent words for each day."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    return sketches.find_frequent_words(
        posts, read_table(spark, data_dir, "stop_words")
    )


def approx_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery latency percentiles, for tuning streaming watermarks."""
    return sketches.compute_latency_percentiles(read_table(spark, data_dir, "posts"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of authors shared by each pair of tracked terms."""
    posts = read_table(spark, data_dir, "posts")
    return sketches.estimate_audience_overlap(posts, inputs.terms(spark, data_dir))
