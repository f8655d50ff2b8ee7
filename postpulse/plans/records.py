"""Classify raw messages, and reshape and route posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs import exports
from postpulse.operators import messages
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.matching import match_terms
from postpulse.operators.records import flatten_summaries
from postpulse.plans import inputs
from postpulse.scratch import new_scratch_path
from postpulse.sources.lookups import read_terms
from postpulse.sources.tables import read_table


def route_message_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw message as a post, a notice, an unknown object or malformed."""
    raw_messages = read_table(spark, data_dir, "raw_messages", spread=True)
    routed = exports.split_messages(raw_messages, new_scratch_path(spark, "messages"))
    return routed.select("message_id", "kind", "post_id")


def control_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stream's deletion, limit, geo-scrub and stall notices."""
    raw_messages = read_table(spark, data_dir, "raw_messages", spread=True)
    return messages.extract_control_notices(
        messages.parse_messages(raw_messages, post_fields=())
    )


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten posts and their authors to the 22-field flat record schema."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    return exports.write_flat_records(posts, new_scratch_path(spark, "flat"))


def export_flat_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat records as JSON Lines."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    return exports.write_flat_json(posts, new_scratch_path(spark, "json"))


def post_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested post summaries and return them flattened."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    return flatten_summaries(
        exports.write_summaries(posts, new_scratch_path(spark, "summaries"))
    )


def match_tracked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked terms that each post matches."""
    posts = deduplicate_posts(read_table(spark, data_dir, "posts"), "text")
    return match_terms(
        posts, read_terms(spark, inputs.write_term_file(spark, data_dir))
    )


def route_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each post to every matching subscription."""
    return exports.write_routed_posts(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "subscriptions"),
        new_scratch_path(spark, "routed"),
    )
