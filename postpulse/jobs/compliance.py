"""Apply authors' post deletion and location scrubbing requests to a stored archive.

Requests are stored alongside the archive, as ids only. Every later load is checked against them
before it is written, so deleted text and scrubbed coordinates are never reintroduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.posts import latitude, longitude
from postpulse.functions.times import utc_date
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.joins import with_join_hint, build_key_filter, join_evenly
from postpulse.scratch import Scratch
from postpulse.sinks.tables import UpsertTable, VersionedTable


def store_archive(posts: DataFrame, archive: VersionedTable) -> None:
    """Insert new posts into the archive, partitioned by the date they were first received.

    Earlier notices still apply: deleted posts are skipped and scrubbed posts get null coordinates.
    """
    df = deduplicate_posts(
        posts,
        "user_id",
        "text",
        scrubbed=F.lit(False),
        latitude=latitude(),
        longitude=longitude(),
        dt=utc_date("received_at"),
    )
    requests = _get_requests_table(posts.sparkSession, archive)
    with Scratch() as scratch:
        if requests.exists():
            df = scratch.materialize(df)
            df = _apply_changes(df, _find_pending_changes(df, requests.read(), scratch))
        if archive.exists():
            dates = (
                posts.select(utc_date("received_at").cast("string"))
                .distinct()
                .collect()
            )
            new_posts = df.join(
                build_key_filter(posts, "id")(archive.read()), "id", "left_anti"
            )
            df = new_posts.unionByName(archive.read({day for (day,) in dates}))
        archive.replace_partitions(df.hint("rebalance", "dt"), F.col("dt"))


def apply_notices(archive: VersionedTable, notices: DataFrame) -> list[str]:
    """Delete posts and scrub coordinates as requested, and return the rewritten partition dates.

    Notices are persisted first, even if the archive does not exist yet. A scan of the id columns
    then finds the posts affected by any stored request, so a later run completes an interrupted
    one, and reapplying a notice is a no-op.
    """
    kind = F.col("kind")
    requests = _get_requests_table(notices.sparkSession, archive)
    post_id = F.col("status_id")
    user_id = F.col("user_id")
    target = F.when(kind == "delete", post_id).when(kind == "scrub_geo", user_id)
    requests.upsert(notices.select(target.alias("target"), kind, "status_id").dropna())
    requests.compact()
    if not archive.exists():
        return []
    with Scratch() as scratch:
        pending = _find_pending_changes(archive.read(), requests.read(), scratch)
        dates = sorted(str(row.dt) for row in pending.select("dt").distinct().collect())
        if dates:
            compliant = _apply_changes(archive.read(dates), pending)
            archive.replace_partitions(
                compliant.hint("rebalance", "dt"), F.col("dt"), dates
            )
    return dates


def _get_requests_table(spark: SparkSession, archive: VersionedTable) -> UpsertTable:
    """Return a table with a row per deleted post, and per account with its max post id to scrub."""

    def merge_requests(df: DataFrame) -> DataFrame:
        return df.groupBy("target", "kind").agg(F.max("status_id").alias("status_id"))

    schema = "target BIGINT, kind STRING, status_id BIGINT"
    return UpsertTable(spark, f"{archive.path}/requests", schema, merge=merge_requests)


def _find_pending_changes(
    posts: DataFrame, requests: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the `id`, `dt` and pending `change` (`remove` or `scrub`) of each affected post."""
    deletes = requests.filter("kind = 'delete'").select("target", F.lit("remove"))
    scrubs = requests.filter("kind = 'scrub_geo'").select("target", "status_id")
    keys = posts.select("id", "user_id", "dt", "scrubbed")
    scrub_change = F.when((F.col("id") <= F.col("up_to")) & ~F.col("scrubbed"), "scrub")
    return scratch.materialize(
        join_evenly(
            keys,
            scratch.materialize(scrubs.toDF("user_id", "up_to")),
            ["user_id"],
            "left",
        )
        .join(
            with_join_hint(scratch.materialize(deletes.toDF("id", "change"))),
            "id",
            "left",
        )
        .select("id", "dt", F.coalesce("change", scrub_change).alias("change"))
        .filter(F.isnotnull("change"))
    )


def _apply_changes(posts: DataFrame, pending: DataFrame) -> DataFrame:
    is_unchanged = F.isnull("change")
    coordinates = {
        name: F.when(is_unchanged, F.col(name)) for name in ("latitude", "longitude")
    }
    return (
        posts.join(with_join_hint(pending.drop("dt")), "id", "left")
        .filter(is_unchanged | (F.col("change") == "scrub"))
        .withColumns({**coordinates, "scrubbed": F.col("scrubbed") | ~is_unchanged})
        .select(posts.columns)
    )
