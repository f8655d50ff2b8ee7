"""Queries that replay stored tables through the streaming collection, archive and publish jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.matching import Subscription
from postpulse.plans import inputs
from postpulse.scratch import new_scratch_path
from postpulse.sinks.folders import read_folder
from postpulse.sinks.topics import FolderDestination
from postpulse.sources.lookups import read_term_list
from postpulse.sources.tables import read_table
from postpulse.streaming.archive import AvroConsumer, PostIngest
from postpulse.streaming.base import StreamJob
from postpulse.streaming.collector import (
    PointInTimeCollector,
    MinuteCountLogger,
    SentimentCollector,
)
from postpulse.streaming.publishers import AvroPublisher, HashtagRelay, RawCapture

PUBLISH_SUBSCRIPTION = Subscription(track=("brasil", "portal"), follow=(7,))
RELAY_SUBSCRIPTION = Subscription(track=("brasil",), languages=("pt",))
CAPTURED_TERMS = ("brasil", "governo", "#eleicao")


def sentiment_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every word of the tracked posts by Portuguese-language authors as they stream in."""
    job = SentimentCollector(
        spark,
        new_scratch_path(spark, "collector"),
        read_term_list(spark, inputs.write_term_file(spark, data_dir)),
        inputs.prepare_lookup_files(spark, data_dir).read,
    )
    inputs.replay_into(job, data_dir, "raw_messages")
    return job.words()


def collector_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a post stream using point-in-time lookups as of each post's arrival minute."""
    job = PointInTimeCollector(
        spark,
        new_scratch_path(spark, "collector"),
        read_lookups=lambda session: inputs.load_lookups(session, data_dir),
        read_edits=lambda session: read_table(session, data_dir, "lexicon_edits"),
    )
    inputs.replay_into(job, data_dir, "posts")
    return job.words()


def minute_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log per-minute counts of input posts and output word rows."""
    job = MinuteCountLogger(
        spark,
        new_scratch_path(spark, "log"),
        lambda session: inputs.load_lookups(session, data_dir),
    )
    inputs.replay_into(job, data_dir, "posts")
    return job.entries()


def avro_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tracked or followed posts as flat Avro records and return them hex-encoded."""
    published_df = _publish(
        spark, data_dir, "value BINARY", AvroPublisher, "posts", PUBLISH_SUBSCRIPTION
    )
    return published_df.select(
        "message_id", "topic", "message_key", F.hex("value").alias("value_hex")
    )


def hashtag_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each tracked Portuguese post once per hashtag, with sequential message keys."""
    value_columns = "value STRING, pos INT, hashtag STRING"
    published_df = _publish(
        spark, data_dir, value_columns, HashtagRelay, "hashtags", RELAY_SUBSCRIPTION
    )
    return published_df.select(
        "message_key", "topic", "value", "message_id", "pos", "hashtag"
    )


def raw_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first 1,000 lines of the tracked stream unmodified."""
    return _publish(
        spark, data_dir, "value STRING", RawCapture, "hadoop", CAPTURED_TERMS
    )


def ingest_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw stream into a typed archive with one row per post."""
    job = PostIngest(spark, new_scratch_path(spark, "archive"))
    inputs.replay_into(job, data_dir, "raw_messages")
    return job.posts()


def consume_avro_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a topic of flat Avro records and flag invalid messages."""
    job = AvroConsumer(spark, new_scratch_path(spark, "consumer"))
    inputs.replay_into(job, data_dir, "topic_records")
    invalid_df = job.quarantined().select("record_id", F.lit(False).alias("valid"))
    valid_df = job.records().withColumn("valid", F.lit(True))
    return invalid_df.unionByName(valid_df, allowMissingColumns=True)


def _publish(
    spark: SparkSession,
    data_dir: str,
    value_columns: str,
    publisher: Callable[..., StreamJob],
    *settings: object,
) -> DataFrame:
    job_dir = new_scratch_path(spark, "publisher")
    job = publisher(spark, job_dir, FolderDestination(f"{job_dir}/topic"), *settings)
    inputs.replay_into(job, data_dir, "raw_messages")
    schema = f"message_id BIGINT, topic STRING, key STRING, {value_columns}"
    return read_folder(spark, f"{job_dir}/topic", schema).withColumnRenamed(
        "key", "message_key"
    )
