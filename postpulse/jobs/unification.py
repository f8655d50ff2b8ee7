"""Merge the post archive, the raw capture and the Avro topic into one table of posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import avro
from postpulse.functions.posts import latitude, longitude, posted_at
from postpulse.functions.times import parse_wire_time
from postpulse.operators.messages import parse_messages
from postpulse.operators.records import MISSING_COUNT
from postpulse.schemas import FLAT_RECORD
from postpulse.scratch import Scratch
from postpulse.sinks.tables import VersionedTable

# Source feeds in priority order, most trusted first.
FEEDS = ("archive", "raw", "topic")

_PARSED_FIELDS = (
    "created_at lang coordinates user.id user.screen_name user.followers_count".split()
)


def unify_feeds(
    posts: DataFrame, raw_messages: DataFrame, topic_records: DataFrame, output: str
) -> DataFrame:
    """Overwrite the `posts` and `quarantine` tables under `output`, and return the posts table.

    Each post has one row with its delivery and feed counts. Its values come from a single delivery,
    selected by feed priority, then earliest arrival, then lowest serial number.
    Malformed lines and undecodable records are quarantined with their feed and raw bytes.
    """
    with Scratch() as scratch:
        parsed = scratch.materialize(
            _parse_raw_messages(raw_messages).union(
                _decode_topic_records(topic_records)
            )
        )
        invalid = parsed.filter(F.isnull("id")).select(
            "feed", "serial", "received_at", "contents"
        )
        VersionedTable(posts.sparkSession, f"{output}/quarantine").replace(invalid)

        archived = _normalize_deliveries(
            posts,
            "archive",
            F.lit(0),
            "received_at",
            _nested_post_fields(),
            F.lit(None),
        )
        priority = F.array_position(F.lit(list(FEEDS)), F.col("feed"))
        selected = F.min_by(
            F.struct("feed", "post.*"), F.struct(priority, "received_at", "serial")
        )
        merged = (
            archived.union(parsed.filter(F.isnotnull("id")))
            .groupBy("id")
            .agg(
                F.count("*").alias("deliveries"),
                F.size(F.collect_set("feed")).alias("feeds"),
                F.min("received_at").alias("first_received"),
                selected.alias("chosen"),
            )
        )
        table = VersionedTable(posts.sparkSession, f"{output}/posts")
        table.replace(merged.select("*", "chosen.*").drop("chosen"))
    return table.read()


def _parse_raw_messages(raw_messages: DataFrame) -> DataFrame:
    """Parse statuses into deliveries, keeping malformed lines with a null id."""
    parsed = parse_messages(raw_messages, _PARSED_FIELDS).filter(
        F.col("kind").isin("status", "malformed")
    )
    cleaned = parsed.withColumn(
        "message", F.when(F.col("kind") == "status", F.col("message"))
    )
    lines = cleaned.select("message_id", "received_at", "payload", "message.*")
    serial = F.col("message_id")
    payload = F.col("payload")
    return _normalize_deliveries(
        lines, "raw", serial, "received_at", _nested_post_fields(), payload
    )


def _decode_topic_records(topic_records: DataFrame) -> DataFrame:
    """Decode flat Avro records and null out sentinel values. Undecodable records get a null id."""
    decoded = topic_records.withColumn(
        "record", avro.decode(F.col("datum"), FLAT_RECORD)
    )
    lat = F.col("coordenada_latitude")
    lon = F.col("coordenada_longitude")
    has_coordinates = (lat != 0) | (lon != 0)
    created_at_with_offset = F.regexp_replace("created_at", r" UTC(?= \d+$)", " +0000")
    post = F.struct(
        parse_wire_time(created_at_with_offset).alias("posted_at"),
        "text",
        F.lit(None).cast("string").alias("lang"),
        F.nullif("user_id", F.lit(MISSING_COUNT)).alias("user_id"),
        F.col("user_screen_name").alias("screen_name"),
        F.nullif("user_followers_count", F.lit(MISSING_COUNT)).alias("followers_count"),
        F.when(has_coordinates, lat).alias("latitude"),
        F.when(has_coordinates, lon).alias("longitude"),
    )
    records = decoded.select("record_id", "appended_at", "datum", "record.*")
    return _normalize_deliveries(
        records, "topic", F.col("record_id"), "appended_at", post, F.col("datum")
    )


def _nested_post_fields() -> Column:
    """Build the common post struct from a record with nested user and coordinate fields."""
    return F.struct(
        posted_at().alias("posted_at"),
        "text",
        "lang",
        F.col("user.id").alias("user_id"),
        "user.screen_name",
        "user.followers_count",
        latitude().alias("latitude"),
        longitude().alias("longitude"),
    )


def _normalize_deliveries(
    df: DataFrame,
    feed: str,
    serial: Column,
    arrival_column: str,
    post: Column,
    payload: Column,
) -> DataFrame:
    return df.select(
        "id",
        F.lit(feed).alias("feed"),
        serial.cast("bigint").alias("serial"),
        F.col(arrival_column).alias("received_at"),
        post.alias("post"),
        F.when(F.isnull("id"), payload.cast("binary")).alias("contents"),
    )
