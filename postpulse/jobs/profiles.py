"""Maintain a table of each author's latest profile from daily batches of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.times import utc_date
from postpulse.scratch import temporary_folder
from postpulse.sinks.folders import write_new_folder
from postpulse.sinks.tables import UpsertTable

_PROFILE_FIELDS = (
    "screen_name",
    "name",
    "location",
    "lang",
    "followers_count",
    "friends_count",
)
_COLUMNS = """user_id BIGINT, last_post_id BIGINT, last_post_received TIMESTAMP,
    screen_name STRING, name STRING, location STRING, lang STRING,
    followers_count BIGINT, friends_count BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP"""


class ProfileTable:
    """A table with one row per author, taken from the latest delivery of their newest post.

    Merges are idempotent and independent of load order, so batches may be late or replayed. The
    cost of a load scales with the number of authors in the batch, not with the size of the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _COLUMNS, merge=_get_latest_profiles)

    def read(self) -> DataFrame:
        return self._table.read().drop("last_post_received")

    def load(self, posts: DataFrame) -> None:
        """Upsert profiles from one batch of posts. A failed load leaves the table unchanged."""
        self._table.upsert(_sightings(posts))
        self._table.compact()

    def load_by_day(self, posts: DataFrame) -> None:
        """Upsert each arrival date as a separate batch, scanning `posts` only once."""
        snapshots = _sightings(posts).withColumn("dt", utc_date("last_seen"))
        with temporary_folder(posts.sparkSession, "loads") as staging_path:
            staged = write_new_folder(snapshots, staging_path, ["dt"])
            for (day,) in sorted(staged.select("dt").distinct().collect()):
                self._table.upsert(staged.filter(F.col("dt") == day).drop("dt"))
        self._table.compact()


def _sightings(posts: DataFrame) -> DataFrame:
    received_at = F.col("received_at")
    return posts.filter(F.isnotnull("user_id") & F.isnotnull("user")).select(
        "user_id",
        F.col("id").alias("last_post_id"),
        received_at.alias("last_post_received"),
        *(f"user.{name}" for name in _PROFILE_FIELDS),
        received_at.alias("first_seen"),
        received_at.alias("last_seen"),
    )


def _get_latest_profiles(profiles: DataFrame) -> DataFrame:
    latest_profile = F.max(
        F.struct("last_post_id", "last_post_received", *_PROFILE_FIELDS)
    )
    merged = profiles.groupBy("user_id").agg(
        latest_profile.alias("newest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select("user_id", "newest.*", "first_seen", "last_seen")
